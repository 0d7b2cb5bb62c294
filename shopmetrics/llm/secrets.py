"""Find credentials in texts, and mask them.

Every rule is a regular expression.  The trigrams that any match must hold are
derived from it; texts without them are not searched.  A rule without such
trigrams searches every text.  What a text holds of the rules' trigrams is
listed in its own row, so texts are neither joined nor shuffled.
"""

from __future__ import annotations

from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm.tables import once, read_documents, texts


class Rule(NamedTuple):
    kind: str
    pattern: str
    whole: str  # what a found span must match to count
    base: bool = True  # counted by itself


_ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]"""
#: What can stand between two runs of a key in one line: blanks, quotes and escapes of source code, marks of quoted or changed lines.
_GAP = r"""(?:[\x20\t\r"',;>#*|+]|-(?!-)|\\++[nrt]?+)*+"""
_GAPS = rf"{_GAP}(?:\n{_GAP})*+"
#: From the first line of a private key to its last one. Where that is missing, or another block begins before it:
#: its headers and long runs of base64, the shorter run after them, and whole lines of base64 that follow.
#: All repeated groups are possessive, so that long keys do not need a deep stack.
_PRIVATE_KEY = (
    "-----BEGIN [A-Z ]{0,30}PRIVATE KEY(?: BLOCK)?-----"
    "(?:[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+-----END [A-Z ]{0,30}PRIVATE KEY(?: BLOCK)?-----"
    rf"|(?:(?:{_GAPS}[A-Z][A-Za-z-]*+:[^\r\n\\]*+)*+(?:{_GAPS}[A-Za-z0-9+/=]{{16,}}+)++(?:{_GAP}\n?{_GAP}[A-Za-z0-9+/=]++)?+)?+"
    rf"(?:{_GAP}\n{_GAP}[A-Za-z0-9+/=]++(?![^\r\n]))*+)"
)
#: In the order in which spans with the same start are listed.
RULES = [
    Rule("assign", _ASSIGNED + "+", _ASSIGNED + "{6,}"),
    Rule("access", "AKIA[A-Z0-9]+", ".{20,}"),
    Rule("hex", "(?<![0-9a-f])[0-9a-f]{24,}", ".*"),
    Rule("private_key", _PRIVATE_KEY, "(?s:.*)", False),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+", ".*", False),
    Rule("chat_token", "xox[abprs]-[A-Za-z0-9-]{10,}", ".*", False),
    Rule("code_token", "gh[opsu]_[A-Za-z0-9]{36,}", ".*", False),
    Rule("access_token", "github_pat_[A-Za-z0-9_]{20,}", ".*", False),
    Rule("cloud_key", r"""(?i:secret_?access_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/]{40}""", ".*", False),
    Rule("bearer", r"(?i:bearer)\x20+[A-Za-z0-9._~+/-]{16,}=*", ".*", False),
]
MASK = "[secret]"


def _literal_runs(parsed) -> list[list[str]]:
    """For each alternative of a pattern, the literal strings that a match holds; the last one may go on."""
    found = [[""]]
    for op, arg in parsed:
        if op is _parser.LITERAL:
            found = [[*a[:-1], a[-1] + chr(arg).lower()] for a in found]
        elif op in (_parser.SUBPATTERN, _parser.BRANCH):
            inner = [r for part in ([arg[3]] if op is _parser.SUBPATTERN else arg[1]) for r in _literal_runs(part)]
            found = [[*a[:-1], a[-1] + b[0], *b[1:]] for a in found for b in inner]
        elif op is not _parser.ASSERT_NOT:
            found = [[*a, ""] for a in found]
    return found


def trigram_query(pattern: str) -> list[list[str]] | None:
    """Lower-case trigrams of which a match holds all of one list; None if it may hold none."""
    lists = [sorted({run[i : i + 3] for run in runs for i in range(len(run) - 2)}) for runs in _literal_runs(_parser.parse(pattern))]
    return lists if all(lists) else None


def _spans(text: Column, order: int, rule: Rule) -> Column:
    """All matches with their places in code points: each search takes up where the last match ended."""
    search = F.lit(rf"(?s)\G(.*?)({rule.pattern})")
    steps = F.arrays_zip(F.regexp_extract_all(text, search, 1).alias("gap"), F.regexp_extract_all(text, search, 2).alias("value"))
    empty = F.expr("cast(array() as array<struct<start: int, kind_order: int, kind: string, end: int, value: string>>)")

    def step(so_far: Column, found: Column) -> Column:
        start = so_far["at"] + F.char_length(found["gap"])
        end = start + F.char_length(found["value"])
        span = F.struct(start.alias("start"), F.lit(order).alias("kind_order"), F.lit(rule.kind).alias("kind"), end.alias("end"), found["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(span)).alias("spans"))

    walked = F.aggregate(steps, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step)["spans"]
    return F.filter(walked, lambda s: s["value"].rlike(f"^(?:{rule.whole})$"))


def secret_spans(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``secrets``: an array of ``start, kind_order, kind, end, value`` by start.

    Places are in code points, ends exclusive.  A null or empty text has an
    empty array.  A column ``secrets`` that is there already is replaced.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in RULES}
    trigrams = sorted({t for lists in queries.values() for one in lists or [] for t in one})
    whole = F.coalesce(F.col(text), F.lit(""))
    held = once(F.lower(whole), lambda lower: F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(lower, t)))
    marked = documents.withColumn("secrets", held)
    none = F.expr("cast(array() as array<struct<start: int, kind_order: int, kind: string, end: int, value: string>>)")
    found = []
    for order, rule in enumerate(RULES):
        may = F.lit(True)
        if lists := queries[rule.kind]:
            may = F.lit(False)
            for needed in lists:
                may = may | (F.size(F.array_except(F.array(*map(F.lit, needed)), F.col("secrets"))) == 0)
        found.append(F.when(may & whole.rlike(rule.pattern), _spans(whole, order, rule)).otherwise(none))
    return marked.withColumn("secrets", F.array_sort(F.concat(*found)))


def mask_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``MASK``; overlapping ones by a single one."""
    text = F.col("text")

    def step(so_far: Column, s: Column) -> Column:
        gap = F.substring(text, so_far["at"] + 1, s["start"] - so_far["at"])
        further = F.struct(s["end"].alias("at"), F.concat(so_far["out"], gap, F.lit(MASK)).alias("out"))
        inside = F.struct(F.greatest(so_far["at"], s["end"]).alias("at"), so_far["out"].alias("out"))
        return F.when((s["start"] >= so_far["at"]), further).otherwise(inside)

    def finish(done: Column) -> Column:
        return F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text)))

    masked = F.aggregate("_secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, finish)
    found = secret_spans(documents.select(F.struct("*").alias("_row"), "text")).withColumnRenamed("secrets", "_secrets")
    new = found.withColumn("_text", F.when(F.size("_secrets") > 0, masked).otherwise(text))
    return new.select(*(F.col("_text").alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in documents.columns))


def documents_with_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets of every document."""
    found = secret_spans(texts(read_documents(spark, data_dir)))
    base = [r.kind for r in RULES if r.base]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(number, base),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )

"""Find personal data in texts.

Regular expressions propose spans, validators confirm them (number ranges, the
Luhn sum of payment cards, the remainder modulo 97 of bank accounts), and words
close by raise or lower the score.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shopmetrics.llm.tables import read_documents, texts

#: Characters on each side of a span in which context words count.
CONTEXT_CHARS = 60
#: Spans of the further kinds, which are less certain by their form, need this score.
MIN_SCORE = 0.5


def luhn_valid(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod97_valid(account: str) -> bool:
    """Whether an account number with a leading country code and check digits leaves 1 modulo 97."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(span: str) -> str:
    return re.sub("[^0-9]", "", span)


def _is_address(span: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in span.split("."))


def _is_card(span: str) -> bool:
    return 14 <= len(d := _digits(span)) <= 19 and luhn_valid(d)


def _is_account(span: str) -> bool:
    """Most of an account number is digits, which tells it from words that pass the checksum by chance."""
    return 15 <= len(a := span.replace(" ", "")) <= 34 and 2 * len(_digits(a)) >= len(a) and mod97_valid(a)


def _is_social_number(span: str) -> bool:
    area, group, serial = span.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


class Kind(NamedTuple):
    name: str
    pattern: re.Pattern
    confirm: Callable[[str], bool]
    base: bool  # counted by itself, whatever its score is
    score: float
    context: re.Pattern


def _near(words: str) -> re.Pattern:
    return re.compile(rf"\b(?:{words})\b", re.IGNORECASE)


#: In the order in which spans with the same start are listed.  Looking behind
#: keeps long runs of digits or letters from being tried again at every place.
KINDS = [
    Kind("email", re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"), lambda s: True, True, 0.9, _near("e-?mail|mail|contact|write")),
    Kind("ip", re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"), _is_address, True, 0.6, _near("ip|address|host|server|login")),
    Kind("card", re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card, True, 0.8, _near("card|visa|credit|payment|pay")),
    Kind("phone", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), lambda s: 10 <= len(_digits(s)) <= 15, True, 0.6, _near("phone|call|tel|mobile|fax|cell")),
    Kind("iban", re.compile(r"(?:[A-Z]{2}|[a-z]{2})[0-9]{2}(?: ?[A-Za-z0-9]{4}){2,7}(?: ?[A-Za-z0-9]{1,3})?"), _is_account, False, 0.7, _near("iban|account|bank|konto|compte|cuenta")),
    Kind("ssn", re.compile(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"), _is_social_number, False, 0.3, _near("ssn|social security|tax")),
]
#: Numbers near these words are seldom personal.
UNLIKELY = _near("example|sample|version|isbn|invoice")
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")


def _emails(text: str, domain: re.Pattern) -> Iterator[tuple[int, int]]:
    """Each ``@`` with the longest local part before it that no earlier address holds.

    Going out from the ``@`` takes one pass, however long a text without any is.
    """
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL_PART.match(text, start - 1, start):
            start -= 1
        found = start < at and domain.match(text, at + 1)
        if found:
            yield start, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


#: Where an account number may start.
ACCOUNT_START = re.compile(r"(?<![A-Za-z0-9])[A-Za-z]{2}[0-9]{2}")


def _accounts(text: str, pattern: re.Pattern) -> Iterator[tuple[int, int]]:
    """The longest run of whole groups from each start that passes the checksum; words that follow a number are left out."""
    done = 0
    for start in (m.start() for m in ACCOUNT_START.finditer(text)):
        found = start >= done and pattern.match(text, start)
        end = found.end() if found else start
        while end > start and (text[end : end + 1].isalnum() or not _is_account(text[start:end])):
            end = max(start, text.rfind(" ", start, end))
        if end > start:
            yield start, end
            done = end


class Span(NamedTuple):
    kind: str
    start: int  # in code points
    end: int
    score: float


def personal_spans(text: str) -> list[Span]:
    """The confirmed spans by start, then in the order of ``KINDS``; spans of different kinds may overlap."""
    found = []
    for order, kind in enumerate(KINDS):
        search = {"email": _emails, "iban": _accounts}.get(kind.name)
        places = search(text, kind.pattern) if search else (m.span() for m in kind.pattern.finditer(text))
        for start, end in places:
            if not kind.confirm(text[start:end]):
                continue
            around = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
            score = kind.score + 0.3 * bool(kind.context.search(around)) - 0.3 * bool(UNLIKELY.search(around))
            if kind.base or score >= MIN_SCORE:
                found.append((start, order, Span(kind.name, start, end, round(min(1.0, max(0.0, score)), 2))))
    return [span for *_, span in sorted(found)]


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Counts and places of personal data in every text.

    Returns ``doc_id``, the numbers ``n_email, n_ip, n_card, n_phone``,
    ``base_sha256`` (of ``kind:start:end`` of those four kinds), ``spans`` (of all
    kinds) and ``scores`` in the same order.  Places are in code points.  A null
    or empty text has no spans.
    """
    base = [k.name for k in KINDS if k.base]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [personal_spans(t.as_py()) for t in batch.column(1)]
            counts = [pa.array([sum(s.kind == k for s in spans) for spans in rows], pa.int64()) for k in base]
            written = [[f"{s.kind}:{s.start}:{s.end}" for s in spans] for spans in rows]
            of_base = [",".join(w for w, s in zip(ws, spans) if s.kind in base) for ws, spans in zip(written, rows)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    *counts,
                    pa.array([hashlib.sha256(b.encode()).hexdigest() for b in of_base], pa.string()),
                    pa.array([",".join(w) for w in written], pa.string()),
                    pa.array([[s.score for s in spans] for spans in rows], pa.list_(pa.float64())),
                ],
                ["doc_id", *(f"n_{k}" for k in base), "base_sha256", "spans", "scores"],
            )

    numbers = ", ".join(f"n_{k} long" for k in base)
    return texts(documents).mapInArrow(scan, f"doc_id long, {numbers}, base_sha256 string, spans string, scores array<double>")


def documents_with_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of every document."""
    return find_personal_data(read_documents(spark, data_dir))

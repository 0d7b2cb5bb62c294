"""A modified Kneser-Ney model of character n-grams, counted by Spark and kept in sorted hash arrays.

The model has one row for each shard of n-grams: their hashes in order, with two
numbers each.  It grows with the texts it has counted, and no task holds more than
one shard.  Texts are scored in blocks: a block asks every shard once for
the different n-grams it holds, and adds up the answers for each of its texts.

The texts to learn from fall into two halves by their content, with a model each, and
every text is scored by the half that has not counted it.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics.llm.tables import few, written

#: Characters of the longest n-grams, unless another length is asked for.
ORDER = 6
#: The chances are spread over so many characters, seen or not.
CHARACTERS = 65_536
#: Texts of about so many characters are scored together, and n-grams stored together.
BLOCK_CHARS, SHARD_NGRAMS = 12_000_000, 250_000
#: Characters worked on at a time, unless one text is longer.
CHUNK_CHARS = 2_000_000
_BASE, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_IN_SHARD = (1 << 40) - 1
#: Names of columns and their numbers for each text.
Measure = Callable[[list[str]], dict[str, np.ndarray]]
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def half_of(text: str) -> int:
    """0 or 1; copies of a text fall into the same half."""
    return zlib.crc32(text.encode("utf-8", "surrogatepass")) & 1


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)


def _mixed(code_points: np.ndarray) -> np.ndarray:
    symbols = (code_points + np.uint64(1)) * _BASE
    return (symbols ^ (symbols >> np.uint64(29))) * _MIX


def _roots(halves: np.ndarray) -> np.ndarray:
    return (halves.astype(np.uint64) + np.uint64(1)) * _MIX


def gram_hashes(grams: list[str], halves: np.ndarray) -> np.ndarray:
    """The hash of each n-gram, which depends on its characters and its half."""
    lengths = np.fromiter(map(len, grams), np.int64, len(grams))
    symbols, starts, found = _mixed(_code_points("".join(grams))), lengths.cumsum() - lengths, _roots(halves)
    for j in range(lengths.max(initial=0)):
        longer = lengths > j
        found[longer] = found[longer] * _BASE + symbols[starts[longer] + j]
    return found


def _different(values: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for each of ``values``, equal where they are, then the value and one of ``places`` for each number."""
    numbers, found = pd.factorize(values)
    one = np.empty(len(found), np.int32)
    one[numbers := numbers.astype(np.int32)] = places
    return numbers, found, one


class Longest:
    """The n-grams of ``order`` characters that end at each character of ``texts``; line breaks go before each text.

    ``numbers`` has the number of the n-gram at each character, ``hashes`` and ``places`` the hash of each different
    one and where it ends in ``row``, and ``lengths`` the characters of each text.
    """

    def __init__(self, texts: list[str], halves: Iterable[int], order: int):
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.row = "".join("\n" * order + t for t in texts)
        symbols = _mixed(_code_points(self.row))
        real = np.ones(len(self.row), bool)
        real[((self.lengths + order).cumsum() - self.lengths)[:, None] - np.arange(1, order + 1)] = False
        hashes = np.repeat(_roots(np.fromiter(halves, np.int32, len(texts))), self.lengths + order)
        for _ in range(order):
            hashes[1:] = hashes[:-1] * _BASE + symbols[1:]
        places = np.flatnonzero(real).astype(np.int32)
        self.numbers, self.hashes, self.places = _different(hashes[places], places)


class Grams(NamedTuple):
    """The different n-grams of one length: their hashes, and the numbers of the n-grams one shorter that they begin and end with."""

    hashes: np.ndarray
    before: np.ndarray
    shorter: np.ndarray


class Block:
    """The different n-grams of up to ``order`` characters in ``texts``, in the half that has not counted them.

    ``rows`` has, for every few texts, their lengths and the number of the longest n-gram at each character,
    and ``levels`` the n-grams by length, the longest first.
    """

    def __init__(self, texts: Iterable[str], order: int):
        self.rows, self.levels = [], []
        hashes, codes, roots = np.empty(0, np.uint64), np.empty((0, order), np.uint32), np.empty(0, np.uint64)
        for part in chunks(texts, BLOCK_CHARS // 16):
            halves = np.array([1 - half_of(t) for t in part])
            row, known = Longest(part, halves, order), len(hashes)
            numbers, hashes = pd.factorize(np.concatenate([hashes, row.hashes]))  # those known already keep their numbers
            numbers = numbers[known:].astype(np.int32)
            new = row.places[numbers >= known]
            characters = np.frombuffer(row.row.encode("utf-32-le", "surrogatepass"), "<u4")
            codes = np.concatenate([codes, characters[new[:, None] - np.arange(order - 1, -1, -1)]])
            roots = np.concatenate([roots, _roots(halves)[np.searchsorted((row.lengths + order).cumsum(), new, "right")]])
            self.rows.append((row.lengths, numbers[row.numbers]))
        codes, places = codes.ravel(), np.arange(order - 1, len(codes) * order, order, dtype=np.int32)
        for k in range(order, 0, -1):
            power = np.uint64(pow(int(_BASE), k - 1, 2**64))
            first, last = (_mixed(codes[at].astype(np.uint64)) for at in (places - (k - 1), places))
            before = (hashes - last) * _INVERSE
            shorter = hashes - (first + roots[places // order] * (_BASE - np.uint64(1))) * power
            numbers, fewer, one = _different(np.concatenate([before, shorter]), np.concatenate([places - 1, places]))
            self.levels.append(Grams(hashes, numbers[: len(hashes)], numbers[len(hashes) :]))
            hashes, places = fewer, one
        self.levels.append(Grams(hashes, hashes[:0], hashes[:0]))

    def questions(self, shards: int) -> tuple[np.ndarray, np.ndarray]:
        """The places of all n-grams that the chances of the texts depend on, in order, and where each stands among the levels."""
        every = _places(np.concatenate([level.hashes for level in self.levels]), shards)
        order = np.argsort(every)
        return every[order], order.astype(np.int32)

    def losses(self, own: np.ndarray, rest: np.ndarray) -> np.ndarray:
        """The negative log probability of each text, given the model's answers for the n-grams of all levels."""
        ends = np.cumsum([len(level.hashes) for level in self.levels])
        owns, rests = np.split(own, ends[:-1]), np.split(rest, ends[:-1])
        chance = np.full(len(self.levels[-1].hashes), 1 / CHARACTERS)
        for i in range(len(self.levels) - 2, -1, -1):
            chance = owns[i] + rests[i + 1][self.levels[i].before] * chance[self.levels[i].shorter]
        loss = -np.log(chance)
        return np.concatenate([np.empty(0), *(np.bincount(np.repeat(np.arange(len(n)), n), loss[at], len(n)) for n, at in self.rows)])


def chunks(texts: Iterable[str], chars: int = CHUNK_CHARS) -> Iterator[list[str]]:
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > chars:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def _counted(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[pa.RecordBatch]:
    for texts in chunks(t.as_py() for batch in batches for t in batch.column(0)):
        for half in range(2):
            own = [t for t in texts if half_of(t) == half]
            if own:
                found = Longest(own, [half] * len(own), order)
                grams = pa.array([found.row[at - order + 1 : at + 1] for at in found.places.tolist()], pa.string())
                yield pa.RecordBatch.from_arrays([pa.array([half] * len(grams), pa.int32()), grams, pa.array(np.bincount(found.numbers))], ["half", "gram", "n"])


def ngram_chances(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """``half, gram, own, rest`` from the column ``text``: for each n-gram the part of its chance that comes from
    its own count, and the part of the chances after it that shorter n-grams share out.

    The longest n-grams count as often as they stand in the texts, shorter ones once for
    each different character seen before them.
    """
    longest = texts.select("text").where("text <> ''").mapInArrow(lambda batches: _counted(batches, order), "half int, gram string, n long").groupBy("half", "gram").agg(F.sum("n").alias("n"))
    counts = longest = written(longest, "ngrams")
    for _ in range(1, order):
        longest = longest.groupBy("half", F.substring("gram", 2, order).alias("gram")).agg(F.count("*").alias("n"))
        counts = counts.union(longest)
    counts = written(counts.withColumn("k", F.length("gram")), "ngram-counts")

    cut = F.lit(0.0)
    for row in counts.groupBy("half", "k").agg(*(F.count_if(F.col("n") == i).alias(f"n{i}") for i in range(1, 5))).collect():  # one row for each half and length
        n1, n2, n3, n4 = (max(1, row[f"n{i}"]) for i in range(1, 5))
        y = n1 / (n1 + 2 * n2)
        discounts = np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.1, [1, 2, 3])
        cut = F.when((F.col("half") == row["half"]) & (F.col("k") == row["k"]), F.element_at(F.array(*map(F.lit, discounts.tolist())), F.least("n", F.lit(3)).cast("int"))).otherwise(cut)
    counts = counts.select("half", "gram", "n", F.expr("left(gram, k - 1)").alias("before"), F.least(cut, F.col("n")).alias("cut"))
    contexts = counts.groupBy("half", "before").agg(F.sum("n").alias("total"), F.sum("cut").alias("left"))
    own = counts.join(contexts, ["half", "before"]).select("half", "gram", ((F.col("n") - F.col("cut")) / F.col("total")).alias("own"), F.lit(None).cast("double").alias("rest"))
    rest = contexts.select("half", F.col("before").alias("gram"), F.lit(None).cast("double").alias("own"), (F.col("left") / F.col("total")).alias("rest"))
    return own.union(rest).groupBy("half", "gram").agg(F.coalesce(F.max("own"), F.lit(0.0)).alias("own"), F.coalesce(F.max("rest"), F.lit(1.0)).alias("rest"))


def ngram_model(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """``shard, shards, grams, own, rest``: the ``ngram_chances`` of the column ``text``, packed in the order of the hashes of their n-grams."""
    chances = written(ngram_chances(texts, order), "ngram-chances")
    shards = 1 + chances.count() // SHARD_NGRAMS

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = _places(gram_hashes(batch["gram"].to_pylist(), batch["half"].to_numpy()), shards).view(np.int64)
            own, rest = (short(batch[c].to_numpy()).astype(np.int32) for c in ("own", "rest"))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (places >> 40, places & _IN_SHARD, own, rest)], ["shard", "gram", "own", "rest"])

    def pack(rows: pa.Table) -> pa.Table:
        grams = rows["gram"].to_numpy().view(np.uint64)
        order = np.argsort(grams)
        values = (_packed_places(grams[order]), *(_packed_numbers(rows[c].to_numpy()[order].astype(np.uint16)) for c in ("own", "rest")))
        return pa.table({"shard": rows["shard"][:1], "shards": pa.array([shards], pa.int64()), **{n: pa.array([v]) for n, v in zip(("grams", "own", "rest"), values)}})

    placed = chances.mapInArrow(hashed, "shard long, gram long, own int, rest int")
    return written(placed.groupBy("shard").applyInArrow(pack, "shard long, shards long, grams binary, own binary, rest binary"), "ngram-model")


def _places(grams: np.ndarray, shards: int) -> np.ndarray:
    """Where n-grams stand in the model, by their hashes: the shard, and 40 bits to find them in it.

    Of the n-grams that the model lacks, one in four million is taken for another.
    """
    return ((grams >> np.uint64(40)) % np.uint64(shards)) << np.uint64(40) | grams & np.uint64(_IN_SHARD)


def _packed_numbers(values: np.ndarray) -> bytes:
    """``values`` compressed, with all first bytes before all second ones, and so on."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def _numbers(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _packed_places(places: np.ndarray) -> bytes:
    return _packed_numbers(np.diff(places, prepend=np.uint64(0)))


def short(values: np.ndarray) -> np.ndarray:
    """Chances in two bytes each: the upper half of a float, rounded, exact to 0.4 percent."""
    return ((values.astype(np.float32).view(np.uint32) + np.uint32(1 << 15)) >> np.uint32(16)).astype(np.uint16)


def _long(values: bytes) -> np.ndarray:
    return (_numbers(values, np.uint16).astype(np.uint32) << np.uint32(16)).view(np.float32)


def _unpacked(column: pa.ChunkedArray) -> Iterator[str]:
    reader = zstandard.ZstdDecompressor()
    return (reader.decompress(v.as_py()).decode("utf-8", "surrogatepass") for v in column)


def _packed(batches: Iterator[pa.RecordBatch], measure: Measure | None) -> Iterator[pa.RecordBatch]:
    """The column ``text`` compressed, its length as ``chars``, and what ``measure`` finds."""
    writer = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        at, column = 0, batch.schema.get_field_index("text")
        for texts in chunks(t.as_py() for t in batch["text"]):
            rows = batch.slice(at, len(texts))
            packed = pa.array([writer.compress(t.encode("utf-8", "surrogatepass")) for t in texts], pa.binary())
            found = {"chars": np.fromiter(map(len, texts), np.int64, len(texts))} | (measure(texts) if measure else {})
            yield pa.RecordBatch.from_arrays([*rows.set_column(column, "text", packed).columns, *map(pa.array, found.values())], [*rows.schema.names, *found])
            at += len(texts)


def all_chars(documents: DataFrame) -> int:
    return documents.agg(F.sum(F.length("text"))).first()[0] or 0


def with_loss(documents: DataFrame, model: DataFrame, chars: int, order: int = ORDER, counts: Iterable[str] = (), measure: Measure | None = None) -> DataFrame:
    """``documents`` with ``chars`` and ``loss``, the negative log probability of ``text``, in place of ``text``.

    ``chars`` is the number of characters of all texts, see ``all_chars``, and ``order`` that of the model.
    ``measure`` gives the further columns ``counts``, whole numbers, for a few texts at a time.
    Every row is scored, whatever repeats.  A null or empty text has a loss of 0.
    Without a model, all texts have the same chance for each character.
    """
    spark = documents.sparkSession
    shards = (model.select("shards").first() or [1])[0]
    blocks = int(1 + chars // BLOCK_CHARS)
    tasks = min(blocks, max(int(spark.conf.get("spark.sql.shuffle.partitions")), blocks // 8))
    kept = [c for c in documents.columns if c != "text"]
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name != "text"]
    rows = documents.select(*kept, F.coalesce("text", F.lit("")).alias("text")).withColumn("block", F.pmod(F.xxhash64("text", *kept), F.lit(blocks)))
    measured = [f"{c} long" for c in ("chars", *counts)]
    placed = rows.mapInArrow(lambda batches: _packed(batches, measure), ", ".join([*columns, "text binary, block long", *measured])).repartition(tasks, "block")

    def ask(rows: pa.Table) -> pa.Table:
        grams, _ = Block(_unpacked(rows["text"]), order).questions(shards)
        ends = np.searchsorted(grams >> np.uint64(40), np.arange(shards + 1))
        asked = [(s, _packed_places(grams[a:b] & np.uint64(_IN_SHARD))) for s, (a, b) in enumerate(pairwise(ends.tolist())) if a < b]
        return pa.table({
            "shard": pa.array([s for s, _ in asked], pa.int64()), "block": pa.array([rows["block"][0].as_py()] * len(asked), pa.int64()),
            "grams": pa.array([g for _, g in asked], pa.binary()), "own": pa.nulls(len(asked), pa.binary()), "rest": pa.nulls(len(asked), pa.binary()),
        })

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, known, values = None, np.zeros(1, np.uint64), short(np.array([[0.0], [1.0]]))
        for batch in batches:
            for row in batch.to_pylist():
                if row["block"] is None:
                    held, known = row["shard"], _numbers(row["grams"], np.uint64).cumsum()
                    values = [_numbers(row[c], np.uint16) for c in ("own", "rest")]
                    continue
                grams = _numbers(row["grams"], np.uint64).cumsum()
                at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                found = (known[at] == grams) & (held == row["shard"])
                answers = [_packed_numbers(np.where(found, v[at], missing).astype(np.uint16)) for v, missing in zip(values, short(np.array([0.0, 1.0])))]
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (row["block"], row["shard"], *answers)], ["block", "shard", "own", "rest"])

    def add(rows: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(_unpacked(rows["text"]), order)
        grams, places = block.questions(shards)
        own, rest = np.zeros(len(grams), np.float32), np.ones(len(grams), np.float32)
        ends = np.searchsorted(grams >> np.uint64(40), np.arange(shards + 1))
        for row in answers.to_pylist():
            at = places[ends[row["shard"]] : ends[row["shard"] + 1]]
            own[at], rest[at] = (_long(row[c]) for c in ("own", "rest"))
        return rows.select([*kept, "chars", *counts]).append_column("loss", pa.array(block.losses(own, rest)))

    asked = placed.groupBy("block").applyInArrow(ask, "shard long, block long, grams binary, own binary, rest binary")
    stored = model.select("shard", F.lit(None).cast("long").alias("block"), "grams", "own", "rest")
    # The stored row of a shard comes before the questions to it, which then pass one by one.
    met = stored.union(asked).repartition("shard").sortWithinPartitions("shard", F.col("block").asc_nulls_first())
    answers = met.mapInArrow(answer, "block long, shard long, own binary, rest binary")
    return placed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(add, ", ".join([*columns, *measured, "loss double"]))


#: A range is as much wider for a text of so many characters as if the median went before it for as many.
PRIOR_CHARS = 300
#: A range reaches from the median as far as these quantiles, times ``MARGIN``.
QUANTILES, MARGIN = (0.1, 0.75), 5.0


def with_range(scored: DataFrame, typical: Column) -> DataFrame:
    """``scored`` with ``perplexity``, and ``low`` and ``high``, its range, in place of ``loss``.

    Ranges come from the rows for which ``typical`` holds, or from all rows of a
    language that has none of these.  They are wider for short texts, whose perplexity
    varies more.  All perplexities are those for each character; empty texts have none.
    """
    scored = scored.withColumn("_lang", F.coalesce("lang", F.lit(""))).withColumn("_typical", F.coalesce(typical, F.lit(False)))
    some = scored.where("chars > 0")
    medians = some.groupBy("_lang", "_typical").agg(F.percentile_approx(F.expr("loss / nullif(chars, 0)"), 0.5, 10_000).alias("median"))
    medians = few(medians.groupBy("_lang").agg(F.max("_typical").alias("_any"), F.max_by("median", "_typical").alias("median")))
    smoothed = F.expr(f"(loss + {PRIOR_CHARS} * median) / (chars + {PRIOR_CHARS})")
    tails = some.join(medians, "_lang").where("_typical = _any").groupBy("_lang").agg(F.percentile_approx(smoothed, list(QUANTILES), 10_000).alias("tails"))
    held = scored.join(medians, "_lang", "left").join(few(tails), "_lang", "left")
    wider = F.expr(f"{MARGIN} * (1 + {PRIOR_CHARS} / nullif(chars, 0))")
    low, high = (F.exp(F.col("median") + wider * (F.get("tails", F.lit(i)) - F.col("median"))) for i in range(2))
    ranged = held.withColumn("perplexity", F.exp(F.expr("loss / nullif(chars, 0)"))).withColumn("low", low).withColumn("high", high)
    return ranged.drop("_lang", "_typical", "_any", "median", "tails", "loss")

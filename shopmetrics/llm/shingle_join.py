"""Link documents that share most of their word shingles.

Two sets with a high Jaccard similarity cannot differ in all of their first few
shingles, in an order that all documents share.  Rare shingles come first, and
each is an index entry by itself.  Where a document has too few of them, its
frequent shingles follow; they fall into classes, and pairs of the same class
are the entries.  As one difference can undo several pairs, such a beginning is
longer: it goes on until every possible set of differences leaves an entry whole.

Documents that meet at an entry are compared with the first one there.  Those
that this leaves in different groups are then compared with some others, and at last
those still in different groups with each other.
Each set has a short string of parities, which tells most pairs apart at once;
only the sets of the other pairs are compared in full.

Links lead only to sets of the same group.  Once the groups are known, all sets of
each are compared with each other, block by block, and only their numbers of links
leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm.components import components
from shopmetrics.llm.tables import read_documents, texts, written

#: Shingles are counted in so many buckets, by hash.
BUCKETS = 1 << 20
#: The shingles of a bucket are frequent when they make up more than this share of all.
FREQUENT_SHARE = 2.0**-18
#: A group is compared in blocks of about so many sets, and of about so many shingles at most.
BLOCK_SETS, BLOCK_SHINGLES = 1000, 1_000_000
#: So many partners of a set are tried at an entry before all of them are.
PARTNERS = 4
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def shingle_hashes(text: str, words: int) -> np.ndarray:
    """Sorted distinct hashes of the shingles of ``words`` words; a shorter text is one shingle."""
    found = text.encode().lower().split()  # bytes: only A-Z are lower-cased, only ASCII white space splits
    if not found:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(h))
    out = np.full(len(h) - size + 1, size, np.uint64)
    for k in range(size):
        out = _mixed(out * _FACTOR + h[k : k + len(out)])
    return np.unique(out)


def set_id(hashes: np.ndarray) -> int:
    """A number for a set of shingles, from 64 bits of its digest."""
    return xxhash.xxh3_64_intdigest(hashes.tobytes()) - (1 << 63)


def parities(hashes: np.ndarray, bits: int | None = None) -> bytes:
    """For each remainder of a division by ``bits``, whether an odd number of hashes has it. By default, one or two bits for each hash."""
    bits = bits or max(8, 1 << len(hashes).bit_length())
    counts = np.bincount((hashes % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """At least so many hashes are in only one of two sets, by their ``parities``."""
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())


def index_entries(hashes: np.ndarray, percent: int, frequent: np.ndarray) -> np.ndarray:
    """The entries of a set. ``frequent`` tells for each bucket whether its shingles are frequent."""
    n = len(hashes)
    needed = n - -(-percent * n // 100) + 1
    is_frequent = frequent[(hashes % np.uint64(BUCKETS)).astype(np.int64)]
    rare = hashes[~is_frequent][:needed]
    if len(rare) == needed or n == 1:  # a single shingle has no partner but equal sets
        return rare
    rest, needed, out = hashes[is_frequent], needed - len(rare), [rare]
    # Partners can be larger or smaller, and must fall into the same classes.
    for level in {int(np.log2(size)) for size in (n * percent / 100, n, n * 100 / percent)}:
        classes = (_mixed(rest) % np.uint64(max(1, 2**level // 20))).astype(np.int64)
        again = np.ones(len(rest), bool)
        again[np.unique(classes, return_index=True)[1]] = False
        end = int(np.searchsorted(np.cumsum(again), needed)) + 1
        order = np.argsort(classes[:end], kind="stable")
        c, h = classes[:end][order], rest[:end][order]
        for gap in range(1, int(np.bincount(c).max())):
            same = c[gap:] == c[:-gap]
            out.append(_mixed(_mixed(h[:-gap][same]) * _FACTOR + h[gap:][same] + np.uint64(level)))
    return np.unique(np.concatenate(out))


def frequent_buckets(docs: DataFrame, words: int) -> np.ndarray:
    """For each bucket of shingles, whether it has more than ``FREQUENT_SHARE`` of all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for at in range(0, len(batch), 500):
                found = np.concatenate([shingle_hashes(t.as_py(), words) for t in batch.column(1).slice(at, 500)])
                total += np.bincount((found % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["bucket", "n"])

    counts = docs.mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()  # at most BUCKETS rows
    n = np.zeros(BUCKETS, np.int64)
    n[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    return n > max(1.0, n.sum() * FREQUENT_SHARE)


def _entries(docs: DataFrame, words: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """``entry, id, size``; and with a null entry one row per document, with its ``doc_id``.

    Each task gives the entries and ``parities`` of equal sets once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, indexed = ["doc_id", "entry", "id", "size", "parities", "brief"], set()
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                sets = [shingle_hashes(t.as_py(), words) for t in part.column(1)]
                ids, sizes = np.array([set_id(s) for s in sets], np.int64), np.array([len(s) for s in sets], np.int64)
                found, odd, brief = [], [], []
                for s, key in zip(sets, ids.tolist()):
                    new = len(s) > 0 and key not in indexed
                    found.append(index_entries(s, percent, shared.value) if new else s[:0])
                    odd.append(parities(s) if new else None)
                    brief.append(np.frombuffer(parities(s, 256), np.int64) if new else None)
                    indexed.add(key)
                none = pa.nulls(len(sets), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), none, pa.array(ids), pa.array(sizes), pa.array(odd, pa.binary()), pa.array(brief, pa.list_(pa.int64()))], names)
                lengths = [len(f) for f in found]
                entries = pa.array(np.concatenate(found).view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.nulls(len(entries), pa.int64()), entries, pa.array(np.repeat(ids, lengths)), pa.array(np.repeat(sizes, lengths)), pa.nulls(len(entries), pa.binary()), pa.nulls(len(entries), pa.list_(pa.int64()))], names)

    return docs.mapInArrow(index, "doc_id long, entry long, id long, size long, parities binary, brief array<long>")


def _maybe_alike(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (``a``, ``b``) without those whose parities differ too much for similar sets."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = np.array([least_difference(x.as_py(), y.as_py()) for x, y in zip(batch["pa"], batch["pb"])], np.int64)
            near = apart * (100 + percent) <= batch["n"].to_numpy() * (100 - percent)
            yield batch.select(["a", "b"]).filter(pa.array(near))

    each = members.where("parities is not null").dropDuplicates(["id"])
    both = pairs.join(each.selectExpr("id as b", "size as nb", "parities as pb"), "b").join(each.selectExpr("id as a", "size as na", "parities as pa"), "a")
    return both.selectExpr("a", "b", "na + nb as n", "pa", "pb").mapInArrow(compare, "a long, b long")


def _sets(wanted: DataFrame, docs: DataFrame, members: DataFrame, words: int) -> DataFrame:
    """``id, hashes`` of the sets in ``wanted`` (``id``), and maybe of some others.

    Each task gives equal sets once, should rows repeat.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = set()
        for batch in batches:
            for at in range(0, len(batch), 100):
                part = {set_id(s): s for s in (shingle_hashes(t.as_py(), words) for t in batch.column("text").slice(at, 100))}
                part = {key: s for key, s in part.items() if key not in given}
                given.update(part)
                yield pa.RecordBatch.from_arrays([pa.array(part.keys(), pa.int64()), pa.array([s.view(np.int64) for s in part.values()], pa.list_(pa.int64()))], ["id", "hashes"])

    one_each = members.join(wanted, "id", "left_semi").groupBy("id").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct()
    one_each = written(one_each, "shingle-compared")  # Spark knows its size then, and broadcasts it if small
    return written(docs.join(one_each, "doc_id", "left_semi").mapInArrow(sets, "id long, hashes array<long>"), "shingle-sets")


def _verified(pairs: DataFrame, docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose sets are similar enough, compared in full."""
    held = _sets(pairs.select("a").union(pairs.select("b")).distinct().toDF("id"), docs, members, words)
    both = pairs.join(held.toDF("b", "hb"), "b").join(held.toDF("a", "ha").join(pairs.select("a"), "a", "left_semi"), "a")
    common = both.select("a", "b", F.size(F.array_intersect("ha", "hb")).alias("i"), (F.size("ha") + F.size("hb")).alias("n"))
    return common.where(f"100L * i >= {percent}L * (n - i)").select("a", "b").distinct()


def similar_counts(sets: list[np.ndarray], percent: int, first: int = 0) -> np.ndarray:
    """To how many of the other ``sets`` each is similar. With ``first``, only pairs of one of the first so many and one of the rest count."""
    sizes = np.array([len(s) for s in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sets)), sizes), held[column] > 1
    row, column = row[shared], (np.cumsum(held > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    left, right = (slice(0, first), slice(first, None)) if first else (slice(None), slice(None))
    common = np.zeros((len(sizes[left]), len(sizes[right])), np.float32)  # exact up to 2 ** 24
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [start, start + 4096]))
        holds = np.zeros((len(sets), min(4096, int(column[-1]) + 1 - start)), np.float32)
        holds[row[part], column[part] - start] = 1
        common += holds[left] @ holds[right].T
    similar = 100 * common.astype(np.int64) >= percent * (sizes[left][:, None] + sizes[right] - common.astype(np.int64))
    if first:
        return np.concatenate([similar.sum(1), similar.sum(0)])
    np.fill_diagonal(similar, False)
    return similar.sum(1)


def _link_counts(groups: DataFrame, docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """``id, n_links``: to how many other sets each set of ``groups`` (``node``, ``component``) is similar."""
    placed = groups.toDF("id", "of").union(groups.select("component", "component").distinct())
    placed = written(placed.join(members.select("id", "size").distinct(), "id"), "shingle-groups")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_SHINGLES)).cast("int")
    large = placed.groupBy("of").agg(blocks.alias("blocks")).where("blocks > 1")  # few: each has at least a block of sets
    dealt = placed.join(F.broadcast(large), "of", "left").selectExpr("id", "of", "coalesce(blocks, 1) as blocks", "cast(pmod(xxhash64(id), coalesce(blocks, 1)) as int) as own")
    # Every two blocks of a group meet once, and each block meets itself.
    meetings = dealt.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).selectExpr("id", "of", "least(own, other) as x", "greatest(own, other) as y", "own > other as second")
    held = _sets(placed.select("id"), docs, members, words).dropDuplicates(["id"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            every, first = sets[False] + sets[True], len(ids[False])
            if now[1] == now[2]:
                n = similar_counts(every, percent)
            else:
                n = similar_counts(every, percent, first) if 0 < first < len(every) else np.zeros(len(every), np.int64)
            return pa.RecordBatch.from_arrays([pa.array(ids[False] + ids[True], pa.int64()), pa.array(n, pa.int64())], ["id", "n"])

        now, ids, sets = None, {}, {}
        for batch in batches:
            keys = zip(*(batch[c].to_pylist() for c in ("of", "x", "y")))
            for key, one, second, hashes in zip(keys, batch["id"].to_pylist(), batch["second"].to_pylist(), batch["hashes"]):
                if key != now:
                    if now:
                        yield counted()
                    now, ids, sets = key, {False: [], True: []}, {False: [], True: []}
                ids[second].append(one)
                sets[second].append(hashes.values.to_numpy())
        if now:
            yield counted()

    together = meetings.join(held, "id").repartition("of", "x", "y").sortWithinPartitions("of", "x", "y")
    return together.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n_links"))


def similar_documents(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, n_links`` for every row.

    Documents link when their sets of shingles have a Jaccard similarity of at
    least ``percent`` hundredths.  ``component_id`` is the smallest ``doc_id``
    that links lead to.  ``n_links`` counts all links of a document's set
    to other sets.  A null or empty text links with nothing.  Rows with a
    null ``doc_id`` get the component of an equal text, if there is one.
    """
    docs = texts(documents)
    found = written(_entries(docs, words, percent, frequent_buckets(docs, words)), "shingle-entries")
    members = found.where("entry is null").select("doc_id", "id", "size", "parities", "brief")
    entries = found.where("entry is not null").select("entry", "id", "size")

    first = entries.groupBy("entry").agg(F.min(F.struct("id", "size")).alias("first"), F.max("id").alias("last")).where("first.id < last")
    met = written(entries.join(first.select("entry", "first"), "entry").distinct(), "shingle-meetings")
    alike = f"100 * least(size, other) >= {percent} * greatest(size, other)"
    pairs = met.select(F.col("first.id").alias("a"), F.col("id").alias("b"), "size", F.col("first.size").alias("other")).where(f"a < b and {alike}")
    links = written(_verified(written(_maybe_alike(pairs.select("a", "b").distinct(), members, percent), "shingle-pairs"), docs, members, words, percent), "shingle-links")

    brief = members.where("brief is not null").dropDuplicates(["id"]).select("id", "brief")
    # The join itself leaves out most pairs, so that a large entry does not give all of its pairs.
    differ = " + ".join(f"bit_count(brief[{i}] ^ brief_b[{i}])" for i in range(4))
    close = f"({differ}) * {100 + percent} <= (size + other) * {100 - percent}"
    # Some partners for each set bring most of a large group together; only what is still apart then meets all others.
    for entries_left, tried in (("n > 1", f"pmod(xxhash64(a, b), n) < {PARTNERS}"), (f"n > {PARTNERS}", f"pmod(xxhash64(a, b), n) >= {PARTNERS}")):
        groups = components(links)
        placed = met.select("entry", "id", "size").join(groups, F.col("id") == F.col("node"), "left").select("entry", "id", "size", F.coalesce("component", "id").alias("of"))
        mixed = placed.groupBy("entry").agg(F.min("of").alias("x"), F.max("of").alias("y"), F.count("*").alias("n")).where(f"x < y and {entries_left}").select("entry", "n")
        apart = written(placed.join(mixed, "entry").join(brief, "id").select("entry", "id", "size", "of", "brief", "n"), "shingle-apart")
        other = apart.select("entry", "id", "size", "of", "brief").toDF("entry", "b", "other", "of_b", "brief_b")
        pairs = apart.withColumnRenamed("id", "a").join(other, "entry").where(f"a < b and of != of_b and {alike} and {close} and {tried}").select("a", "b").distinct()
        pairs = written(_maybe_alike(pairs, members, percent), "shingle-pairs")
        links = written(links.union(_verified(pairs, docs, members, words, percent)), "shingle-links")

    groups = components(links)
    degree = _link_counts(groups, docs, members, words, percent)
    rows = members.where("size > 0").join(groups.withColumnRenamed("node", "id"), "id", "left").join(degree, "id", "left")
    rows = written(rows.select("doc_id", "size", F.coalesce("component", "id").alias("of"), F.coalesce("n_links", F.lit(0)).alias("n_links")), "shingle-rows")
    smallest = rows.groupBy("of").agg(F.min("doc_id").alias("component_id"))
    linked = rows.join(smallest, "of").select("doc_id", F.col("size").alias("n_shingles"), "component_id", "n_links")
    return linked.union(members.where("size = 0").select("doc_id", F.lit(0).cast("long"), "doc_id", F.lit(0).cast("long")))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their shingles of four words."""
    return similar_documents(read_documents(spark, data_dir), words=4, percent=85)

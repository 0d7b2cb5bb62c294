"""Pack tokenised documents into fixed-length training sequences.

Every task streams over its documents and keeps a fixed number of open windows.
A document that fills whole windows is cut into them; the rest goes into the
open window it fits best.  When it fits none and no more may be opened, the
fullest window is topped up with the head of the rest and emitted.  The windows
still open when the tasks end are merged over groups of tasks.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopmetrics.llm.tables import read_documents, texts, written

WINDOW = 2048
OPEN_WINDOWS = 16
END_ID = 1
#: Tasks whose leftover windows are merged together.
TASKS_MERGED = 64

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def byte_level_encoder(path: str):
    """A fast encoder with the vocabulary of a byte-level BPE ``tokenizer.json``.

    The file spells each byte as a printable character: itself where it is
    printable, and otherwise the next free character from 256 on.
    """
    import tiktoken

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    words = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    return tiktoken.Encoding(os.path.basename(path), pat_str=words, mergeable_ranks=ranks, special_tokens=special)


def token_ids(text: str, path: str) -> np.ndarray:
    """The ids of a whole text, little-endian unsigned 32-bit."""
    try:
        ids = byte_level_encoder(path).encode_to_numpy(text, allowed_special="all", disallowed_special=())
    except ValueError:  # its word splitter gives up on very long runs of white space
        ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    return np.asarray(ids, dtype="<u4")


class Packer:
    """Bounded-space online best fit with free cuts.

    ``closed`` collects the pieces of emitted windows as tuples in the order of
    ``PIECES``; ``open`` maps a window's number to its pieces and length.
    """

    def __init__(self, window: int, open_windows: int, first_sequence: int):
        self.window, self.limit, self.next = window, open_windows, first_sequence
        self.open: dict[int, list] = {}
        self.used: dict[int, int] = {}
        self.closed: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray, start: int = 0, total: int | None = None) -> None:
        total, at, end = total if total is not None else len(ids), 0, len(ids)
        while end - at >= self.window:
            self._place(self._new(), doc_id, ids[at : at + self.window], start + at, total)
            at += self.window
        while at < end:
            left = end - at
            fits = [(self.window - used, k) for k, used in self.used.items() if self.window - used >= left]
            if fits:
                free, k = min(fits)
            elif len(self.used) < self.limit:
                free, k = self.window, self._new()
            else:
                k = max(self.used, key=lambda w: (self.used[w], -w))
                free = self.window - self.used[k]
            taken = min(free, left)
            self._place(k, doc_id, ids[at : at + taken], start + at, total)
            at += taken

    def _new(self) -> int:
        self.next += 1
        self.open[self.next - 1], self.used[self.next - 1] = [], 0
        return self.next - 1

    def _place(self, k: int, doc_id: int | None, ids: np.ndarray, start: int, total: int) -> None:
        self.open[k].append((doc_id, start, len(ids), zlib.crc32(ids.tobytes()), total, k, self.used[k], ids))
        self.used[k] += len(ids)
        if self.used[k] == self.window:
            self.closed += [p[:-1] for p in self.open.pop(k)]
            del self.used[k]


def _batch(rows: list[tuple], leftovers: list[tuple] = ()) -> pa.RecordBatch:
    names = [c.split()[0] for c in PIECES.split(", ")]
    columns = [pa.array([r[i] for r in (*rows, *leftovers)], pa.int64()) for i in range(len(names))]
    ids = pa.array([None] * len(rows) + [r[-1].tobytes() for r in leftovers], pa.binary())
    task = pa.array([TaskContext.get().partitionId()] * len(ids), pa.int64())
    return pa.RecordBatch.from_arrays([*columns, ids, task], [*names, "ids", "task"])


def pack_documents(
    documents: DataFrame, tokenizer: str, window: int = WINDOW, open_windows: int = OPEN_WINDOWS, end_id: int = END_ID
) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in which sequence.

    A document is the ids of its text, then ``end_id``; a null or empty text is
    ``end_id`` alone.  A null or repeated ``doc_id`` is carried along as it is.
    Sequences hold ``window`` ids, but for the last ones of each merged group of
    tasks: those have lengths that are powers of two and so need no padding.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(window, open_windows, TaskContext.get().partitionId() << 33)
        end = np.array([end_id], dtype="<u4")
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc_id, np.concatenate([token_ids(text.as_py(), tokenizer), end]))
                if len(packer.closed) >= 10_000:
                    yield _batch(packer.closed)
                    packer.closed = []
        yield _batch(packer.closed, [p for pieces in packer.open.values() for p in pieces])

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        rows = table.sort_by([("task", "ascending"), ("sequence_id", "ascending"), ("offset", "ascending")]).to_pylist()
        left = sum(r["length"] for r in rows)
        sequence, size, used, out = (key[0].as_py() << 33) + (1 << 32), 0, 0, []
        for r in rows:
            ids, at = np.frombuffer(r["ids"], dtype="<u4"), 0
            while at < len(ids):
                if used == size:
                    size = window if left >= window else 1 << (left.bit_length() - 1)
                    sequence, used, left = sequence + 1, 0, left - size
                piece = ids[at : at + size - used]
                out.append((r["doc_id"], r["start"] + at, len(piece), zlib.crc32(piece.tobytes()), r["doc_tokens"], sequence, used))
                at, used = at + len(piece), used + len(piece)
        names = [c.split()[0] for c in PIECES.split(", ")]
        return pa.table({n: pa.array([x[i] for x in out], pa.int64()) for i, n in enumerate(names)})

    packed = written(texts(documents).mapInArrow(pack, f"{PIECES}, ids binary, task long"), "packing")
    leftovers = packed.where("ids is not null").withColumn("merged", F.expr(f"task div {TASKS_MERGED}"))
    merged = leftovers.groupBy("merged").applyInArrow(merge, PIECES)
    return packed.where("ids is null").drop("ids", "task").union(merged)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 2,048 tokens."""
    return pack_documents(read_documents(spark, data_dir), tokenizer_file())

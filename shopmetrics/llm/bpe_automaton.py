"""Encode and decode texts with a byte-pair automaton compiled from a merge list.

The automaton reads tokens.  It starts with one state that every single symbol
leads back to, and each merge ``(u, v) -> w`` adds one gadget, in order:

- after ``u``, the arc ``v`` is removed: that pair is now always merged;
- wherever ``u`` could be read, ``w`` can be read too, and leads to a state that
  starts as a copy of the one after ``v``.

What the automaton accepts is exactly what greedy merging produces, so a word
has a single accepted path.  States are copied lazily: a token keeps the state
that it was copied from and when, and arcs are looked up through these links
once, then kept in a table.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Regex, Tokenizer, pre_tokenizers

from shopmetrics.llm.packing import tokenizer_file
from shopmetrics.llm.tables import read_documents, texts

#: Words and arcs that a Python process remembers; those it meets later are worked out each time.
REMEMBERED = 400_000


class MergeAutomaton:
    """Deterministic token automaton over symbols, the last one of a word marked by ``suffix``."""

    def __init__(self, merges: list[tuple[str, str]], vocabulary: dict[str, int], suffix: str = ""):
        self.ids, self.suffix = vocabulary, suffix
        self.longest = max(map(len, vocabulary), default=1)
        self.removed: dict[tuple[str, str], int] = {}  # arc v after u, and the merge that removed it
        self.read_like: dict[str, tuple[str, int]] = {}  # w is read wherever u was at that merge
        self.leads_like: dict[str, tuple[str, int]] = {}  # and leads to where v led at that merge
        for time, (u, v) in enumerate(merges):
            self.removed[u, v] = time
            self.read_like[u + v] = u, time
            self.leads_like[u + v] = v, time
        self.arcs: dict[tuple[str, str], bool] = {}

    def follows(self, last: str, token: str) -> bool:
        """Whether the state after ``last`` has an arc for ``token``."""
        known = self.arcs.get((last, token))
        if known is None:
            known = self._has_arc(last, token)
            if len(self.arcs) < REMEMBERED:
                self.arcs[last, token] = known
        return known

    def _has_arc(self, last: str, token: str) -> bool:
        never = len(self.removed) + 1
        state, copied = last, never
        while state is not None:
            part, joined = token, never
            while part is not None:
                time = self.removed.get((state, part), never)
                if time < copied and time <= joined and time < never:
                    return False
                part, joined = self.read_like.get(part, (None, 0))
            state, copied = self.leads_like.get(state, (None, 0))
        return True

    def encode(self, word: str) -> list[str]:
        """The tokens on the word's accepted path.

        Every beginning of the word has one accepted path, so it is enough to
        keep the last token of each and follow them back from the end.
        """
        n, last = len(word), [""] * (len(word) + 1)
        for end in range(1, n + 1):
            mark = self.suffix if end == n else ""
            for start in range(max(0, end - self.longest), end):
                token = word[start:end] + mark
                if token in self.ids and (not start or self.follows(last[start], token)):
                    last[end] = token
                    break
        path, end = [], n
        while end:
            path.append(last[end])
            end -= len(last[end]) - (len(self.suffix) if end == n else 0)
        return path[::-1]


def character_class(pattern: str) -> str:
    """The characters that a one-character pattern of the tokenizers library stands for, as ranges for ``re``.

    The two libraries may know different versions of Unicode.
    """
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x40000))))  # the planes above have none of these
    runs = pre_tokenizers.Split(Regex(pattern + "+"), "removed", invert=True).pre_tokenize_str(every)
    return "".join(f"\\U{ord(run[0]):08x}-\\U{ord(run[-1]):08x}" for run, _ in runs)


class WordTokenizer:
    """Texts to ids and back, for a ``tokenizer.json`` of lower-case words with a word-end mark.

    Special tokens in a text stand for themselves.  The rest is composed (NFC),
    lower-cased, and split into words without white space.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        merges = [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        self.automaton = MergeAutomaton(merges, model["vocab"], model["end_of_word_suffix"] or "")
        self.normalizer = Tokenizer.from_file(path).normalizer  # composes, and lower-cases each character by itself
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.token_of = {i: t for t, i in (model["vocab"] | self.special).items()}
        self.words: dict[str, bytes] = {}
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self.spelling = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
        contractions = "'s|'t|'re|'ve|'m|'ll|'d"
        self.ascii_words = re.compile(rf"{contractions}|[A-Za-z]+|[0-9]|[^\sA-Za-z0-9]+", re.ASCII)
        letters, numbers, space = map(character_class, (r"\p{L}", r"\p{N}", r"\s"))
        self.any_words = re.compile(rf"{contractions}|[{letters}]+|[{numbers}]|[^{space}{letters}{numbers}]+")
        # Without the rare characters beyond the basic plane, the classes are single table lookups.
        letters, numbers = (re.sub(r"\\U000[1-9a-f]\w{4}-\\U\w{8}|\\U0010\w{4}-\\U\w{8}", "", c) for c in (letters, numbers))
        self.basic_words = re.compile(rf"{contractions}|[{letters}]+|[{numbers}]|[^{space}{letters}{numbers}]+")

    def _split(self, text: str) -> list[str]:
        if text.isascii():
            return self.ascii_words.findall(text.lower())
        try:
            text.encode("latin-1")  # has no combining marks
            return self.basic_words.findall(text.lower())
        except UnicodeEncodeError:
            text = self.normalizer.normalize_str(text)
        basic = len(text.encode("utf-16-le", "surrogatepass")) == 2 * len(text)
        return (self.basic_words if basic else self.any_words).findall(text)

    def _word(self, word: str) -> bytes:
        tokens = self.automaton.encode(word.encode().decode("latin-1").translate(self.spelling))
        ids = [self.automaton.ids[t] for t in tokens]
        known = struct.pack(f"<{len(ids)}I", *ids)
        if len(self.words) < REMEMBERED:
            self.words[word] = known
        return known

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        ids = []
        for i, part in enumerate(self.specials.split(text) if "<|" in text else [text]):
            if i % 2:
                ids.append(struct.pack("<I", self.special[part]))
                continue
            get, word = self.words.get, self._word
            ids += [get(w) or word(w) for w in self._split(part)]
        return b"".join(ids)

    def decode(self, ids: bytes) -> str:
        """The labels of the arcs that ``ids`` name, with blanks between."""
        return " ".join(map(self.token_of.__getitem__, struct.unpack(f"<{len(ids) // 4}I", ids)))


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def encode_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``ids`` (binary, little-endian unsigned 32-bit) and ``decoded`` of every text.

    A null or empty text has no ids and decodes to an empty text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                ids = [words.encode(t.as_py()) for t in part.column(1)]
                decoded = [words.decode(i) for i in ids]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    return texts(documents).mapInArrow(encode, "doc_id long, ids binary, decoded string")


def token_digests(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: as ``encode_documents``, with digests for the ids and text."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        for batch in batches:
            counts, ids_digests, text_digests = [], [], []
            for text in batch.column(1):
                ids = words.encode(text.as_py())
                counts.append(len(ids) // 4)
                ids_digests.append(hashlib.sha256(ids).hexdigest())
                text_digests.append(hashlib.sha256(words.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_digests), pa.array(text_digests)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return texts(documents).mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids and decoded text, under the lower-case word vocabulary."""
    return token_digests(read_documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"))

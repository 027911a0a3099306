"""Byte-level BPE encoding and decoding of a text column.

Texts are split into words by the vocabulary's split pattern.  The words a
batch has not met before are encoded together: their symbols lie in one flat
array, and each merge round looks up every adjacent pair by binary search over
the sorted pair keys and merges, in each word, the pair of lowest rank.
Results equal those of the ``tokenizers`` library with
``add_special_tokens=False``: strings of special tokens inside a text become
their ids.

Null texts count as empty and give an empty list; a null list decodes to the
empty string.  An input column that has the output's name is replaced.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Unicode white space.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
NO_RANK = np.iinfo(np.int64).max
#: Characters of the words kept per worker, and of the texts worked on at a time.
CACHED_CHARS = 1_500_000
CHUNK_CHARS = 250_000
#: Words of more bytes are merged one by one.
LONG_WORD = 500


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of every range, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def every_second(places: np.ndarray, overlaps_last: np.ndarray) -> np.ndarray:
    """Of places that overlap the one before, as in "aaa", every second one, from the left."""
    first = np.append(True, ~overlaps_last)[:len(places)]
    step = np.arange(len(places))
    return places[(step - np.maximum.accumulate(np.where(first, step, 0))) % 2 == 0]


#: Contractions, then runs of letters, of numerals, of other signs and of white space.
PLAIN_PATTERN = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[^\W\d_]+| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+")


@functools.cache
def full_pattern() -> tuple[re.Pattern, frozenset[str]]:
    """The same pattern for any text, and the characters that PLAIN_PATTERN reads otherwise.

    ``re`` counts numerals beyond the decimal digits as letters and separator
    controls as white space; listing them in the classes makes matching slow.
    """
    numerals = "".join(c for c in map(chr, range(sys.maxunicode + 1))
                       if unicodedata.category(c) in ("Nl", "No"))
    pattern = re.compile(rf"'(?:s|t|re|ve|m|ll|d)| ?[^\W\d_{numerals}]+| ?[\d{numerals}]+| ?(?:[^\w{SPACE}]|_)+"
                         rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
    return pattern, frozenset(numerals + "\x1c\x1d\x1e\x1f")


def split_words(text: str) -> list[str]:
    pattern, odd = full_pattern()
    return (PLAIN_PATTERN if odd.isdisjoint(text) else pattern).findall(text)


def special_tokens(spec: dict) -> dict[str, int]:
    return {t["content"]: t["id"] for t in spec.get("added_tokens") or []}


class Spellings:
    """The bytes that each token stands for."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        to_byte = byte_characters()
        ids = spec["model"]["vocab"] | special_tokens(spec)
        spelling = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            known = all(c in to_byte for c in token)
            spelling[i] = bytes(to_byte[c] for c in token) if known else token.encode()
        self.bytes = np.frombuffer(b"".join(spelling), np.uint8)
        self.length = np.array([len(s) for s in spelling], np.int64)
        self.start = np.cumsum(self.length) - self.length

    def decode(self, ids: np.ndarray) -> str:
        lengths = self.length[ids]
        return self.bytes[ranges(self.start[ids], lengths)].tobytes().decode("utf-8", "replace")


class BytePairs:
    """A vocabulary's merge table, and the words encoded so far."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        to_byte = byte_characters()
        self.special = special_tokens(spec)
        self.size = max((vocab | self.special).values()) + 1
        self.of_byte = np.zeros(256, np.int64)
        for c, b in to_byte.items():
            self.of_byte[b] = vocab.get(c, 0)

        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)[order]
        self.place_of_rank = np.argsort(order)
        # All places of a pair can merge in one round only if no merge makes a pair of lower rank.
        made = {i: r for r, i in zip(order.tolist(), self.merged.tolist(), strict=True)}
        if any(made.get(k, -1) >= r for key, r in zip(self.keys.tolist(), order.tolist(), strict=True)
               for k in divmod(key, self.size)):
            raise ValueError("a merge uses a symbol that only a later merge makes")
        cut = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, cut)) + ")") if cut else None
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.chars = 0
        self.stored = np.zeros(0, np.int32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def merge_long(self, word: bytes) -> np.ndarray:
        """Token ids of one long word.

        A merge only makes pairs of higher rank, so places wait under the rank
        of their pair, and every rank comes up once.  Symbols are linked to the
        next one and the one before; a merged place takes in the next symbol.
        """
        n = len(word)
        symbols = np.append(self.of_byte[np.frombuffer(word, np.uint8)], -1)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        waiting: dict[int, list[np.ndarray]] = {}
        due: list[int] = []

        def wait(places: np.ndarray) -> None:
            pair = symbols[places] * self.size + symbols[after[places]]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            known = (self.keys[at] == pair) & (after[places] < n)
            order = np.argsort(at[known], kind="stable")
            places, at = places[known][order], at[known][order]
            cuts = np.flatnonzero(np.diff(at)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(at)]):
                if a < b:
                    rank = int(self.ranks[at[a]])
                    if rank not in waiting:
                        waiting[rank] = []
                        heapq.heappush(due, rank)
                    waiting[rank].append(places[a:b])

        wait(np.arange(n))
        while due:
            rank = heapq.heappop(due)
            at = self.place_of_rank[rank]
            places = np.unique(np.concatenate(waiting.pop(rank)))
            places = places[symbols[places] * self.size + symbols[after[places]] == self.keys[at]]
            places = every_second(places, after[places[:-1]] == places[1:])
            gone = after[places]
            symbols[places], symbols[gone] = self.merged[at], -1
            after[places] = after[gone]
            before[after[places]] = places
            wait(np.unique(np.concatenate([places, before[places][before[places] >= 0]])))
        return symbols[symbols >= 0].astype(np.int32)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and how many each word has."""
        long = [k for k, w in enumerate(words) if len(w) > LONG_WORD]
        if not long:
            return self.merge_together(words)
        ids, lengths = self.merge_together([b"" if len(w) > LONG_WORD else w for w in words])
        parts = np.split(ids, np.cumsum(lengths)[:-1])
        for k in long:
            parts[k] = self.merge_long(words[k])
        return np.concatenate(parts), np.array([len(p) for p in parts], np.int64)

    def merge_together(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(w) for w in words], np.int64)
        symbols = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), lengths)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            pair = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            known = (self.keys[at] == pair) & (owner[:-1] == owner[1:])
            rank = np.append(np.where(known, self.ranks[at], NO_RANK), NO_RANK)
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(owner))))
            ended = lowest == NO_RANK
            if ended.any():
                done.append((owner[ended], symbols[ended]))
            chosen = np.flatnonzero((rank == lowest) & ~ended)
            if len(chosen):
                chosen = every_second(chosen, np.diff(chosen) == 1)
                symbols[chosen] = self.merged[at[chosen]]
            keep = ~ended
            keep[chosen + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        if not done:
            return np.zeros(0, np.int32), np.zeros(len(words), np.int64)
        owners, ids = (np.concatenate(x) for x in zip(*done, strict=True))
        return ids[np.argsort(owners, kind="stable")].astype(np.int32), np.bincount(owners, minlength=len(words))

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.index]
        if not new:
            return
        ids, lengths = self.merge([w.encode() for w in new])
        self.chars += sum(map(len, new))
        self.index.update(zip(new, range(len(self.starts), len(self.starts) + len(new)), strict=True))
        self.starts = np.append(self.starts, len(self.stored) + np.cumsum(lengths) - lengths)
        self.lengths = np.append(self.lengths, lengths)
        self.stored = np.append(self.stored, ids)

    def words(self, text: str) -> list[str]:
        """Words of a text; a special token's string is a word of its own."""
        if self.special_pattern is None or not self.special_pattern.search(text):
            return split_words(text)
        parts = self.special_pattern.split(text)
        return [w for i, p in enumerate(parts) for w in ([f"\0special{p}"] if i % 2 else split_words(p))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and how many each text has."""
        if self.chars > CACHED_CHARS:
            self.forget()
        if not self.index and self.special:
            names = [f"\0special{s}" for s in self.special]
            self.index = dict(zip(names, range(len(names)), strict=True))
            self.stored = np.array([*self.special.values()], np.int32)
            self.starts, self.lengths = np.arange(len(names)), np.ones(len(names), np.int64)
        split = [self.words(t) for t in texts]
        self.learn(set().union(*split))
        counts = np.array([len(s) for s in split], np.int64)
        at = np.fromiter(map(self.index.__getitem__, chain.from_iterable(split)), np.int64, int(counts.sum()))
        ids = self.stored[ranges(self.starts[at], self.lengths[at])]
        before = np.append(0, np.cumsum(self.lengths[at]))
        ends = np.cumsum(counts)
        return ids, before[ends] - before[ends - counts]


@functools.lru_cache(maxsize=1)
def merge_table(definition: str) -> BytePairs:
    return BytePairs(definition)


@functools.lru_cache(maxsize=1)
def spellings(definition: str) -> Spellings:
    return Spellings(definition)


def chunks(texts: pa.Array) -> Iterator[list[str]]:
    """Texts in runs of about CHUNK_CHARS characters, so that memory stays bounded."""
    run, size = [], 0
    for t in texts:
        text = t.as_py() or ""
        run.append(text)
        size += len(text)
        if size >= CHUNK_CHARS:
            yield run
            run, size = [], 0
    if run:
        yield run


def encode(docs: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of column ``text`` as ``array<int>`` column ``ids``.

    ``tokenizer_path`` names a byte-level BPE file in the format of the
    ``tokenizers`` library; it is read once, where the job is defined, and
    travels with the tasks.
    """
    definition = open(tokenizer_path, encoding="utf-8").read()
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = merge_table(shared.value)
        for batch in batches:
            found = [pairs.encode(run) for run in chunks(batch)]
            values = np.concatenate([np.zeros(0, np.int32), *(x[0] for x in found)])
            offsets = np.concatenate([[0], *(x[1] for x in found)]).cumsum().astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn(ids, F.arrow_udf(run, "array<int>")(F.col(text)))


def decode(tokens: DataFrame, tokenizer_path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that column ``ids`` spells, special tokens included, as column ``text``.

    Bytes that are not valid UTF-8 give the replacement character.
    """
    definition = open(tokenizer_path, encoding="utf-8").read()
    shared = tokens.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = spellings(shared.value)
        for batch in batches:
            flat, at = np.asarray(batch.values), np.asarray(batch.offsets)
            yield pa.array([tokens.decode(flat[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)], pa.string())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return tokens.withColumn(text, F.arrow_udf(run, "string")(F.coalesce(ids, F.array().cast("array<int>"))))


def ids_digest(ids: str) -> Column:
    """Hexadecimal SHA-256 of the decimal ids joined by commas."""
    return F.sha2(F.array_join(F.col(ids).cast("array<string>"), ","), 256)


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per document: its token count, a digest of the ids, and one of the text they decode to."""
    tokens = encode(docs.select("doc_id", "text"), tokenizer_path)
    return decode(tokens, tokenizer_path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), ids_digest("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document with the byte-level vocabulary in ``TOKENIZER_DIR``."""
    return round_trip(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                      os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

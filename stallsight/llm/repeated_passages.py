"""Passages that occur more than once in a corpus, found with FM-indexes and removed.

A window is ``length`` consecutive words.  Windows are dealt to shards by the
smallest hash of ``GRAM`` words in them, so that equal windows meet in one
shard, and neighbours with the same smallest hash travel together as a segment:

1. Segments are counted by their hash.  One that occurs twice is repeated as a
   whole, and one whose smallest hash occurs nowhere else has no repeat.
2. Of the rest, every shard builds a compressed index: the Burrows-Wheeler
   transform of its segments in a wavelet matrix.  Backward search follows all
   windows at once and drops each as soon as its interval holds it alone, so
   the windows left are those whose matching statistic reaches ``length``.
3. A smallest hash with more words than one index should hold, as at the edges
   of a passage that many documents share, gets no index.  Its windows are
   counted by their own hash, which spreads them over all tasks.
4. Words under a repeated window are removed from their documents.

Windows are judged on the given texts, not on what removal leaves.  Null and
short texts have no windows and keep all words.  Every document loses the words
of its own text, also if it shares its key or has none.  Columns of the
documents that have an output's name are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallsight.llm.columns import row_id
from stallsight.llm.word_hashes import MULTIPLIER, mix, powers, run_hashes, text_chunks, word_hashes

GRAM = 8
#: Words indexed together, and ids of documents that are sent to all executors at most.
SHARD_WORDS, MOST_BROADCAST = 2_000_000, 1_000_000
#: Words with one smallest hash that are indexed; if there are more, their windows are counted.
MARK_WORDS = 200_000


class FMIndex:
    """Counts of patterns in an array of symbols from 1; 0 separates texts."""

    def __init__(self, symbols: np.ndarray, longest: int):
        rank, step = symbols.astype(np.int64), 1
        order = np.argsort(rank, kind="stable")
        while step <= longest:  # sorted by so many symbols, intervals of shorter patterns are exact
            after = np.append(rank[step:], np.zeros(min(step, len(rank)), np.int64))[:len(rank)]
            key = rank * (int(rank.max()) + 1) + after
            order = np.argsort(key, kind="stable")
            rank[order] = np.cumsum(np.append(0, key[order][1:] != key[order][:-1]))
            step *= 2
        last = symbols[order - 1]
        self.before = np.append(0, np.cumsum(np.bincount(symbols)))
        self.levels = []
        for bit in reversed(range(max(1, int(symbols.max()).bit_length()))):
            ones = (last >> bit) & 1
            packed = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64, np.int64)).astype(np.uint8), bitorder="little").view(np.uint64)
            sums = np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int64))
            self.levels.append((bit, packed, sums, len(ones) - int(ones.sum())))
            last = np.concatenate([last[ones == 0], last[ones == 1]])
        self.first = self.descend(np.arange(len(self.before) - 1), np.zeros(len(self.before) - 1, np.int64))

    def descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Follow the symbols' bits down the wavelet matrix from the given places."""
        for bit, packed, sums, zeros in self.levels:
            word = at >> 6
            part = packed[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
            ones = sums[word] + np.bitwise_count(part)
            at = np.where((symbol >> bit) & 1, zeros + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the patterns with one more symbol in front."""
        shift = self.before[symbol] - self.first[symbol]
        return shift + self.descend(symbol, low), shift + self.descend(symbol, high)


def repeated_starts(segments: list[np.ndarray], length: int) -> list[np.ndarray]:
    """For every segment, where windows start that occur again in any of the segments."""
    sizes = np.array([len(s) for s in segments])
    flat = np.unique(np.concatenate(segments), return_inverse=True)[1] + 1
    begin = np.cumsum(sizes + 1) - sizes - 1
    symbols = np.zeros(int(sizes.sum()) + len(sizes), np.int64)
    symbols[np.arange(len(flat)) + np.repeat(np.arange(len(sizes)), sizes)] = flat
    index = FMIndex(symbols, length)
    starts = np.concatenate([b + np.arange(n - length + 1) for b, n in zip(begin, sizes, strict=True)])
    low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(symbols))
    for k in reversed(range(length)):
        low, high = index.extend(symbols[starts + k], low, high)
        again = high - low > 1
        starts, low, high = starts[again], low[again], high[again]
    cuts = np.searchsorted(starts, begin)
    return [part - b for part, b in zip(np.split(starts, cuts[1:]), begin, strict=True)]


def segments(docs: DataFrame, length: int) -> DataFrame:
    """(mark, content, doc, start, windows): runs of windows with the same smallest hash at the same place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for chunk in text_chunks(batch["text"]):
                words, counts = word_hashes(chunk)
                owner = np.repeat(np.arange(len(chunk)), counts)
                total = len(words) - length + 1
                if total > 0:
                    grams = np.lib.stride_tricks.sliding_window_view(run_hashes(words, GRAM), length - GRAM + 1)
                    place = np.arange(total) + grams.argmin(axis=1)
                    inside = owner[:total] == owner[length - 1:]
                    first = inside & np.append(True, (place[1:] != place[:-1]) | ~inside[:-1])
                    at = np.flatnonzero(first)
                    last = np.append(inside & np.append(first[1:] | ~inside[1:], True), False)[:total]
                    size = np.flatnonzero(last) - at + 1
                    turn = powers(MULTIPLIER, len(words) + 1)
                    sums = np.append(np.uint64(0), np.cumsum(words * turn[:-1], dtype=np.uint64))
                    back = powers(pow(MULTIPLIER, -1, 1 << 64), len(words))[at]
                    content = mix((sums[at + size + length - 1] - sums[at]) * back + size.astype(np.uint64))
                    mark = run_hashes(words, GRAM)[place[at]]
                    begin = np.cumsum(counts) - counts
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(mark.view(np.int64)), pa.array(content.view(np.int64)), batch["doc"].take(pa.array(owner[at] + done)),
                         pa.array((at - begin[owner[at]]).astype(np.int32)), pa.array(size.astype(np.int32))],
                        ["mark", "content", "doc", "start", "windows"])
                done += len(chunk)

    kind = dict(docs.dtypes)["doc"]
    return docs.mapInArrow(run, f"mark long, content long, doc {kind}, start int, windows int")


def joined_with_lists(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """``docs`` with the rows of the same doc as a list; the lists are broadcast if they are few."""
    lists = rows.groupBy("doc").agg(F.collect_list(F.struct(*(c for c in rows.columns if c != "doc"))).alias("rows"))
    if how == "inner" and rows.count() <= MOST_BROADCAST:
        lists = F.broadcast(lists)
    return docs.join(lists, "doc", how)


def search_shards(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """(doc, start, windows) for each repeated window of the wanted segments, whose words are read from the texts."""
    kind = dict(docs.dtypes)["doc"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, done = batch["rows"].to_pylist(), 0
            for chunk in text_chunks(batch["text"]):
                words, counts = word_hashes(chunk)
                found = [(r["mark"], done + k, r["start"], words[b + r["start"]:b + r["start"] + r["windows"] + length - 1].view(np.int64))
                         for k, b in enumerate((np.cumsum(counts) - counts).tolist()) for r in rows[done + k]]
                done += len(chunk)
                mark, doc, start, part = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(mark), batch["doc"].take(pa.array(doc)), pa.array(start, pa.int32()),
                                                  pa.array(part, pa.list_(pa.int64()))], ["mark", "doc", "start", "words"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0

        def result() -> pa.RecordBatch:
            starts = repeated_starts([h[3] for h in held], length)
            return pa.RecordBatch.from_arrays(
                [pa.array([h[1] for h, s in zip(held, starts, strict=True) for _ in s]),
                 pa.array([h[2] + int(x) for h, s in zip(held, starts, strict=True) for x in s], pa.int32())], ["doc", "start"])

        for batch in batches:
            lists = batch["words"]
            flat, ends = np.asarray(lists.values), np.asarray(lists.offsets)
            for k, (mark, doc, start) in enumerate(zip(*(batch[c].to_pylist() for c in ("mark", "doc", "start")), strict=True)):
                if size >= SHARD_WORDS and mark != held[-1][0]:  # a shard ends only between marks
                    yield result()
                    held, size = [], 0
                held.append((mark, doc, start, flat[ends[k]:ends[k + 1]]))
                size += len(held[-1][3])
        if held:
            yield result()

    parts = joined_with_lists(docs, wanted, "inner").select("doc", "text", "rows").mapInArrow(cut, f"mark long, doc {kind}, start int, words array<long>")
    found = parts.repartition("mark").sortWithinPartitions("mark").mapInArrow(search, f"doc {kind}, start int")
    return found.withColumn("windows", F.lit(1))


def count_windows(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """What ``search_shards`` returns, from counts of the windows' hashes; no task holds all windows of a mark."""
    kind = dict(docs.dtypes)["doc"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, done = batch["rows"].to_pylist(), 0
            for chunk in text_chunks(batch["text"]):
                words, counts = word_hashes(chunk)
                hashes = run_hashes(words, length).view(np.int64)
                for k, b in enumerate((np.cumsum(counts) - counts).tolist()):
                    start = np.concatenate([np.arange(r["start"], r["start"] + r["windows"]) for r in rows[done + k]])
                    yield pa.RecordBatch.from_arrays([pa.array(hashes[b + start]), batch["doc"].take(pa.array(np.full(len(start), done + k))),
                                                      pa.array(start.astype(np.int32))], ["window", "doc", "start"])
                done += len(chunk)

    windows = joined_with_lists(docs, wanted, "inner").select("doc", "text", "rows").mapInArrow(cut, f"window long, doc {kind}, start int").checkpoint()
    again = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    return windows.join(again, "window").select("doc", "start", F.lit(1).alias("windows"))


def wanted_segments(contents: DataFrame, length: int) -> DataFrame:
    """One segment of each content that may share windows with others; ``hot`` if its mark has too many words for an index."""
    marks = contents.groupBy("mark").agg(F.count("*").alias("contents"), F.min("n").alias("least"), F.sum(F.col("one.windows") + length - 1).alias("words"))
    marks = marks.where("contents > 1 and least = 1").select("mark", (F.col("words") > MARK_WORDS).alias("hot"))
    return contents.join(marks, "mark").select("mark", "hot", "one.*")


def remove_repeats(docs: DataFrame, length: int = 35, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept``, the words left, joined by single spaces."""
    texts = docs.select(row_id(key, text).alias("doc"), F.col(text).alias("text"))
    rows = segments(texts, length)
    place = F.struct("doc", "start", "windows")
    contents = rows.groupBy("mark", "content").agg(F.count("*").alias("n"), F.min(place).alias("one")).checkpoint()
    wanted = wanted_segments(contents, length).checkpoint()
    hot = wanted.where("hot").drop("hot")
    whole = rows.join(contents.where("n > 1").select("mark", "content"), ["mark", "content"]).select("doc", "start", "windows")
    repeats = whole.unionByName(search_shards(texts, wanted.where("not hot").drop("hot"), length))
    if not hot.isEmpty():
        repeats = repeats.unionByName(count_windows(texts, hot, length))

    @F.arrow_udf("struct<n_words:long,n_removed:long,kept:string>")
    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        found = []
        for t, places in zip(texts, lists, strict=True):
            words = (t.as_py() or "").encode().split()
            gone = np.zeros(len(words) + 1, np.int64)
            for p in places.as_py() or []:
                gone[p["start"]] += 1
                gone[min(len(words), p["start"] + p["windows"] + length - 1)] -= 1
            stays = np.cumsum(gone[:-1]) == 0
            found.append({"n_words": len(words), "n_removed": int((~stays).sum()),
                          "kept": b" ".join(w for w, s in zip(words, stays.tolist(), strict=True) if s).decode()})
        return pa.array(found, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("n_words", "n_removed", "kept")]
    # The documents' own columns travel as one, so that none can clash with those added here.
    rows = joined_with_lists(docs.select(F.struct(*kept).alias("_row"), row_id(key, text).alias("doc")), repeats, "left")
    return rows.select("_row", cut(F.col(f"_row.`{text}`"), F.col("rows")).alias("_cut")).select("_row.*", "_cut.*")


def passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without its repeated passages of 35 words, as counts and a digest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

"""Periodic runs: stretches of a text in which the same few words repeat back to back.

Places of a text are ordered by the words that follow them.  Neighbours in
that order are then united, those with the longest common words first, and
every class keeps its places in text order.  Two places that become neighbours
within a class, at a distance no greater than the words they have in common,
begin a run whose smallest period is that distance.

A run is as long as it can be: no word next to it continues its period.  Runs
of different periods may overlap.  A null, empty or blank text has no words
and no runs.  Rows are kept as they are, repeated ones too; an input column
that has an output's name is replaced.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallsight.llm.word_hashes import text_chunks

#: A run has at least so many words, and so many times its period.
LEAST_WORDS, LEAST_REPEATS = 6, 4


def ordered_places(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Places ordered by the words that follow, and their ranks by the next 1, 2, 4, ... words.

    ``words`` has a number for every word, different in different texts;
    ``ends`` the end of each place's text.  Two places have equal ranks when
    as many words after them are equal; the last ranks are all different.
    """
    n = len(words)
    slots, places, keys = np.arange(n), np.arange(n), words
    order, rank, ranks = np.arange(n), np.zeros(n, np.int64), []
    while len(places):
        sort = np.argsort(keys, kind="stable")
        places, keys = places[sort], keys[sort]
        new = np.append(True, keys[1:] != keys[:-1])
        rank = rank.copy()
        rank[places] = slots[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        order[slots] = places
        ranks.append(rank.astype(np.int32))
        shared = ~(new & np.append(new[1:], True))
        slots, places = slots[shared], places[shared]
        after = places + (1 << len(ranks) - 1)
        keys = rank[places] * (n + 1) + np.where(after < ends[places], rank[np.minimum(after, n - 1)] + 1, 0)
    return order, ranks


def common_words(a: np.ndarray, b: np.ndarray, ends: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """How many words after the places ``a`` equal those after the places ``b`` of the same text."""
    found, last = np.zeros(len(a), np.int64), len(ends) - 1
    for k in reversed(range(len(ranks))):
        x, y = a + found, b + found
        inside = np.maximum(x, y) < ends[a]
        found += (inside & (ranks[k][np.minimum(x, last)] == ranks[k][np.minimum(y, last)])).astype(np.int64) << k
    return found


def seeds(pairs: Iterator[tuple[int, int, int]], repeats: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of stretches that repeat so often; ``pairs`` has (common words, place, place), most words first."""
    classes: dict[int, list[int]] = {}
    found = []
    for common, a, b in pairs:
        large, small = classes.get(a) or [a], classes.get(b) or [b]
        if len(large) < len(small):
            large, small = small, large
        at = [bisect(large, x) for x in small]
        for k, (x, i) in enumerate(zip(small, at)):
            # Between two places of the large class may lie several of the small one: only the outer ones meet a new neighbour.
            if i and (k == 0 or at[k - 1] != i) and (x - large[i - 1]) * (repeats - 1) <= common:
                found.append((large[i - 1], x - large[i - 1] + common, x - large[i - 1]))
            if i < len(large) and (k + 1 == len(small) or at[k + 1] != i) and (large[i] - x) * (repeats - 1) <= common:
                found.append((x, large[i] - x + common, large[i] - x))
        if len(small) == 1:
            large.insert(at[0], small[0])
        else:
            large += small
            large.sort()
        classes[a] = classes[b] = large
        for x in small:
            classes[x] = large
        classes[large[0]] = large
    return found


def find_runs(texts: list[list[bytes]], least: int, repeats: int) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and period; starts count through all texts."""
    sizes = np.array([len(t) for t in texts], np.int64)
    stops = np.cumsum(sizes)
    owner, ends, begins = np.repeat(np.arange(len(texts)), sizes), np.repeat(stops, sizes), np.repeat(stops - sizes, sizes)
    ids: dict[bytes, int] = {}
    words = np.fromiter((ids.setdefault(w, len(ids)) for w in chain.from_iterable(texts)), np.int64, int(sizes.sum()))
    order, ranks = ordered_places(owner * len(ids) + words, ends)
    # The places start and start + period of a run have at least so many words in common.
    common = min(max(least - p, (repeats - 1) * p, 1) for p in range(1, least + 1))
    a, b = order[:-1], order[1:]
    near = ranks[min(common.bit_length(), len(ranks)) - 1] if ranks else words
    a, b = (x[near[a] == near[b]] for x in (a, b))
    length = common_words(a, b, ends, ranks)
    down = np.argsort(-length, kind="stable")
    down = down[length[down] >= common]
    runs = np.array(seeds(zip(length[down].tolist(), a[down].tolist(), b[down].tolist()), repeats), np.int64).reshape(-1, 3)
    start, size, period = runs.T
    earlier = (start > begins[start]) & (words[start - 1] == words[start + period - 1])
    runs = runs[~earlier & (size >= least)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeated_words(runs: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words some run holds after its first period."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(steps)[:n] > 0


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS, repeats: int = LEAST_REPEATS, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``runs`` (start, length, period; in words from 0) and ``collapsed``.

    ``collapsed`` has the text's words joined by one space, of every run only
    the first period.  Words are runs of anything but ASCII white space.
    """
    if repeats < 2:
        raise ValueError("a run repeats its period at least twice")

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            counts, found, kept = [], [np.zeros((0, 3), np.int64)], []
            per_text = []
            for chunk in text_chunks(batch):
                texts = [t.split() for t in chunk]
                runs = find_runs(texts, least, repeats)
                stops = np.cumsum([0, *map(len, texts)])
                cuts = np.searchsorted(runs[:, 0], stops)
                keep = ~repeated_words(runs, int(stops[-1]))
                for k, words in enumerate(texts):
                    has_runs = cuts[k] < cuts[k + 1]
                    kept.append(b" ".join(compress(words, keep[stops[k]:stops[k + 1]].tolist()) if has_runs else words))
                counts.extend(map(len, texts))
                per_text.extend(np.diff(cuts).tolist())
                runs[:, 0] -= np.repeat(stops[:-1], np.diff(cuts))
                found.append(runs)
            rows = pa.StructArray.from_arrays([pa.array(c, pa.int32()) for c in np.concatenate(found).T], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *per_text]), pa.int32()), rows)
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int32()), lists, pa.array(kept, pa.binary()).cast(pa.string())],
                                             ["n_words", "runs", "collapsed"])

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    kind = "struct<n_words:int,runs:array<struct<start:int,length:int,period:int>>,collapsed:string>"
    made = F.arrow_udf(run, kind)(F.col(text))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("n_words", "runs", "collapsed")]
    return docs.select(F.struct(*others).alias("row"), made.alias("made")).select("row.*", "made.*")


def run_digests(found: DataFrame) -> DataFrame:
    """Per document: its number of runs, the one that repeats most often, and digests of all runs and of the collapsed text."""
    # Of different fractions of whole numbers under 2**26, the nearest doubles differ too.
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("repeats"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("most.start")).cast("long").alias("start"),
        F.col("most.length").cast("long").alias("length"), (-F.col("most.period")).cast("long").alias("period"),
        F.floor(F.lit(1000).cast("long") * F.col("most.length") / -F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))

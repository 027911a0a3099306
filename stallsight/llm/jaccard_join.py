"""Near-duplicate documents by an exact join in the metric space of Jaccard distance.

A document is the set of its word shingles.  Regions form around pivots:

1. Every set is cut into parts by hash, more parts than two similar sets can
   have differences, so that similar sets agree in a whole part.  Of the
   sets that agree in a part, one is the pivot, and the others belong to its
   region; a set belongs to the region of every pivot that it meets.
2. The distance of every set to its pivots is measured.  Sets within the
   threshold of a pivot are linked with it, and so with each other.
3. What remains are sets beyond the threshold of their pivot.  They are
   compared with the region's other sets whose distance to the pivot is near
   enough to their own for the triangle inequality to allow a link.  Large
   regions are cut into blocks that are compared pair by pair.

Both steps first compare sketches, of a bit or two per shingle, which never
show more differences than two sets have.  Shingles are only sent for sets
whose sketches leave a link possible.

No similar pair is missed and none is assumed.  Groups of equal sets count as
one set throughout, and links are only as many as hold a group together.

Null and blank texts have an empty set and are linked with nothing.  A text of
fewer words than a shingle is one shingle.  Sets are told apart by a 64-bit
hash.  Columns of the documents that have an output's name are replaced.

Rows with the same key and text are copies of one document.  Rows that share
only the key, or have none, are documents of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallsight.llm.columns import join_with_nulls
from stallsight.llm.components import connected_components
from stallsight.llm.word_hashes import MULTIPLIER, mix, run_hashes, text_chunks, word_hashes

#: Shingles of a region that are compared in one task, from either side; and those of sets compared by sketch.
BLOCK_SHINGLES, SKETCHED_SHINGLES = 150_000, 3_000_000
#: Ratio of the largest to the smallest set of a size class; above 1 / threshold.
CLASS_RATIO = 1.5
#: At most so many rows of about 60 bytes are sent to all executors to pick their texts; more are joined by a shuffle.
MOST_BROADCAST = 1_000_000


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of every text, with A to Z made small."""
    for chunk in text_chunks(texts):
        words, counts = word_hashes([t.lower() for t in chunk])
        runs = run_hashes(words, length)
        for n, end in zip(counts.tolist(), np.cumsum(counts).tolist(), strict=True):
            if n >= length:
                yield np.unique(runs[end - n:end - length + 1])
            else:
                yield run_hashes(words[end - n:end], n) if n else np.zeros(0, np.uint64)


@lru_cache(maxsize=100_000)
def size_classes(size: int, percent: int) -> list[tuple[int, int, int]]:
    """(class, parts, most differences) for the classes in which a set of ``size`` can have similar sets."""
    low, k, found = 1, 0, []
    while low * percent <= size * 100:
        high = int(low * CLASS_RATIO)
        if size <= high:  # its own class, or the next, where larger sets may be similar
            most = 2 * high * (100 - percent) // (100 + percent)
            found.append((k, most + 1 + math.ceil(most / 10), most))
        low, k = high + 1, k + 1
    return found


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the parts of a set; any two similar sets have one in common."""
    size, found = len(shingles), []
    content = mix(shingles + np.uint64(MULTIPLIER))
    for k, parts, most in size_classes(size, percent):
        part = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        salt = part[first] * np.uint64(1 << 20) + np.uint64(k)
        found.append(mix(np.add.reduceat(content, first) + mix(salt)))
        if len(first) <= most:
            # Too few parts have shingles to be sure of one without a difference: by the smallest shingles then.
            found.append(mix(shingles[:size - -(-size * percent // 100) + 1] ^ np.uint64(k + 1)))
    # 48 bits are enough, as chance meetings are measured like all others, and they take less room in the shuffle.
    return (np.concatenate(found) >> np.uint64(16)).view(np.int64)


def node_of(shingles: np.ndarray) -> int | None:
    """Identifier of a set; null if it is empty."""
    if not len(shingles):
        return None
    return int(mix(np.add.reduce(mix(shingles), keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def sketch_of(shingles: np.ndarray) -> bytes:
    """For each of as many buckets as the set has shingles or more, whether an odd number of shingles falls into it."""
    buckets = 1 << max(6, (len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets) & 1
    return np.packbits(odd.astype(bool), bitorder="little").tobytes()


def folded(sketches: np.ndarray, words: int) -> np.ndarray:
    """Sketches (last axis: 64-bit words) as they would be with fewer buckets."""
    while sketches.shape[-1] > words:
        half = sketches.shape[-1] // 2
        sketches = sketches[..., :half] ^ sketches[..., half:]
    return sketches


def least_distance(size: int, sketch: np.ndarray, sizes: np.ndarray, sketches: np.ndarray) -> np.ndarray:
    """Lower bounds of the Jaccard distance of a set to other sets, whose sketches have one length."""
    words = min(len(sketch), sketches.shape[-1])
    odd = np.bitwise_count(folded(sketches, words) ^ folded(sketch, words)).sum(axis=-1, dtype=np.int64)
    differences = np.maximum(odd, np.abs(sizes - size))
    return 2 * differences / (sizes + size + differences)


def described(docs: DataFrame, length: int) -> DataFrame:
    """(doc, digest, size, node, sketch, copies) of all documents, copies counted in one row."""
    @F.arrow_udf("struct<size:long,node:long,sketch:binary>")
    def run(texts: pa.Array) -> pa.Array:
        found = [(len(s), node_of(s), sketch_of(s) if len(s) else None) for s in shingle_sets(texts, length)]
        size, node, sketch = zip(*found, strict=True) if found else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(size, pa.int64()), pa.array(node, pa.int64()), pa.array(sketch, pa.binary())],
                                          ["size", "node", "sketch"])

    rows = docs.select("doc", "digest", run("text").alias("set")).select("doc", "digest", "set.*")
    return rows.groupBy("doc", "digest").agg(*(F.first(c).alias(c) for c in ("size", "node", "sketch")), F.count("*").alias("copies"))


def marked(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """(signature, node) for every part of every set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in filter(len, shingle_sets(batch["text"], length)):
                marks = signatures(s, percent)
                yield pa.RecordBatch.from_arrays([pa.array(marks), pa.array(np.full(len(marks), node_of(s)))], ["signature", "node"])

    return docs.select("text").mapInArrow(run, "signature long, node long")


def meetings(marks: DataFrame) -> DataFrame:
    """(pivot, node): every set with the smallest of those that agree with it in a part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, pivot = None, 0
        for batch in batches:
            mark, node = (np.asarray(batch[c]) for c in ("signature", "node"))
            if not len(mark):
                continue
            first = np.append(mark[0] != last, mark[1:] != mark[:-1])
            at = np.maximum.accumulate(np.where(first, np.arange(len(mark)), -1))
            pivots = np.where(at < 0, pivot, node[at])
            last, pivot = mark[-1], pivots[-1]
            met = np.unique(np.stack([pivots, node], axis=1)[pivots != node], axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(met[:, 0]), pa.array(met[:, 1])], ["pivot", "node"])

    return marks.repartition("signature").sortWithinPartitions("signature", "node").mapInArrow(run, "pivot long, node long").distinct()


def with_sets(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``wanted``, which has doc, digest and copies of a document, with its shingles in their place."""
    @F.arrow_udf("array<long>")
    def sets(texts: pa.Array) -> pa.Array:
        return pa.array([s.view(np.int64) for s in shingle_sets(texts, length)], pa.list_(pa.int64()))

    of = ["doc", "digest", "copies"]
    lists = wanted.groupBy(*of).agg(F.collect_list(F.struct(*(c for c in wanted.columns if c not in of))).alias("rows")).checkpoint()
    number, copies = lists.agg(F.sum(F.size("rows")), F.max("copies")).first()
    if (number or 0) <= MOST_BROADCAST:
        lists = F.broadcast(lists)
    found = join_with_nulls(docs, lists, ["doc", "digest"])
    if (copies or 0) > 1:
        found = found.dropDuplicates(["doc", "digest"])
    found = found.select("rows", sets("text").alias("shingles"))
    return found.select(F.explode("rows").alias("row"), "shingles").select("row.*", "shingles")


def cells(regions: DataFrame, block: int) -> DataFrame:
    """Rows of the regions that have sets beyond the threshold, dealt to blocks (pivot, i, j).

    In a block, the rows that ask are compared with the others.  Every set
    beyond the threshold asks all sets of its region in one block or another.
    """
    totals = regions.groupBy("pivot").agg(F.sum("size").alias("all"), F.sum(F.when(~F.col("near"), F.col("size"))).alias("far"))
    blocks = lambda c: F.ceil(F.col(c) / block).cast("int")
    rows = regions.join(totals.where("far > 0").select("pivot", blocks("far").alias("far_blocks"), blocks("all").alias("all_blocks")), "pivot")
    own = lambda c: F.pmod(F.xxhash64("node"), F.col(c)).cast("int")
    each = lambda c: F.explode(F.sequence(F.lit(0), F.col(c) - 1))
    return rows.where(~F.col("near")).select("*", F.lit(True).alias("asks"), own("far_blocks").alias("i"), each("all_blocks").alias("j")).unionByName(
        rows.select("*", F.lit(False).alias("asks"), each("far_blocks").alias("i"), own("all_blocks").alias("j"))).drop("far_blocks", "all_blocks")


def allowed_by_pivot(low: np.ndarray, high: np.ndarray, x: int, percent: int) -> np.ndarray:
    """Sets that the triangle inequality lets be similar to set ``x``; distances to the pivot lie between low and high."""
    most = 1 - percent / 100 + 1e-9
    return (low - high[x] <= most) & (low[x] - high <= most)


def linkable(regions: DataFrame, percent: int) -> DataFrame:
    """(pivot, node) of the sets that may have a link besides that with their pivot, going by sketches.

    ``regions`` has pivot, node, near (within the threshold), low and high (bounds of the distance), size and sketch.
    """
    def compare(table: pa.Table) -> pa.Table:
        asks, node, low, high, size = (np.asarray(table[c]) for c in ("asks", "node", "low", "high", "size"))
        sketches = [np.frombuffer(b.as_py(), np.uint64) for b in table["sketch"]]
        lengths, kept = np.array([len(b) for b in sketches]), np.zeros(len(node), bool)
        alike = {n: np.flatnonzero(~asks & (lengths == n)) for n in np.unique(lengths).tolist()}
        stacks = {n: np.stack([sketches[k] for k in rows]) for n, rows in alike.items() if len(rows)}
        for x in np.flatnonzero(asks):
            allowed = allowed_by_pivot(low, high, x, percent) & (node != node[x])
            for n, stack in stacks.items():
                rows = alike[n]
                near = least_distance(size[x], sketches[x], size[rows], stack) <= 1 - percent / 100 + 1e-9
                found = rows[near & allowed[rows]]
                kept[found] = True
                kept[x] |= len(found) > 0
        return pa.table({"pivot": table["pivot"].filter(pa.array(kept)), "node": pa.array(node[kept])})

    rows = cells(regions, SKETCHED_SHINGLES).select("pivot", "i", "j", "asks", "node", "low", "high", "size", "sketch")
    return rows.groupBy("pivot", "i", "j").applyInArrow(compare, "pivot long, node long").distinct()


def region_links(regions: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) of the sets beyond the threshold of their pivot with the other sets of the region.

    Sets that earlier links of a task hold together are not compared again.
    ``regions`` has pivot, node, near, low, high, size and shingles.
    """
    def compare(table: pa.Table) -> pa.Table:
        asks, node, low, high = (np.asarray(table[c]) for c in ("asks", "node", "low", "high"))
        sets = table["shingles"].combine_chunks()
        flat, sizes = np.asarray(sets.flatten()), np.asarray(sets.value_lengths(), np.int64)
        codes = np.unique(flat, return_inverse=True)[1]
        ends, links = np.cumsum(sizes), []
        owner, held = np.repeat(np.arange(len(sizes)), sizes), np.zeros(len(codes) + 1, bool)
        other = ~asks[owner]
        codes_of_others, owner_of_others = codes[other], owner[other]
        group = np.unique(node, return_inverse=True)[1]
        for x in np.flatnonzero(asks):
            allowed = ~asks & allowed_by_pivot(low, high, x, percent) & (group != group[x])
            if not allowed.any():
                continue
            mine = codes[ends[x] - sizes[x]:ends[x]]
            held[mine] = True
            common = np.bincount(owner_of_others[held[codes_of_others]], minlength=len(sizes))
            held[mine] = False
            linked = np.flatnonzero(allowed & (100 * common >= percent * (sizes + sizes[x] - common)))
            joined, first = np.unique(group[linked], return_index=True)
            links += [(int(node[x]), int(y)) for y in node[linked[first]]]
            group[np.isin(group, joined)] = group[x]
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    rows = cells(regions, BLOCK_SHINGLES).select("pivot", "i", "j", "asks", "node", "low", "high", "shingles")
    return rows.groupBy("pivot", "i", "j").applyInArrow(compare, "a long, b long")


def distances(met: DataFrame, sets: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """``met`` (pivot, node) with size and sketch of the node, and near, low and high of its distance to the pivot."""
    @F.arrow_udf("double")
    def least(size: pa.Array, sketch: pa.Array, pivot_size: pa.Array, pivot_sketch: pa.Array) -> pa.Array:
        words = lambda b: np.frombuffer(b.as_py(), np.uint64)
        rows = zip(np.asarray(size), sketch, np.asarray(pivot_size), pivot_sketch, strict=True)
        return pa.array([float(least_distance(a, words(s), b, words(t))) for a, s, b, t in rows], pa.float64())

    pivots = sets.select(F.col("node").alias("pivot"), F.col("size").alias("pivot_size"), F.col("sketch").alias("pivot_sketch"))
    guessed = met.join(sets.select("node", "size", "sketch"), "node").join(pivots, "pivot").select(
        "pivot", "node", "size", "sketch", least("size", "sketch", "pivot_size", "pivot_sketch").alias("low")).checkpoint()
    possible = guessed.where(F.col("low") <= 1 - percent / 100 + 1e-9).select("pivot", "node")
    source = sets.select("node", "copies", "doc", "digest")
    centres = with_sets(texts, possible.select(F.col("pivot").alias("node")).distinct().join(source, "node"), length)
    centres = centres.select(F.col("node").alias("pivot"), F.col("shingles").alias("pivot_set"))
    common = F.size(F.array_intersect("shingles", "pivot_set"))
    union = F.size("shingles") + F.size("pivot_set") - common
    measured = with_sets(texts, possible.join(source, "node"), length).join(centres, "pivot").select(
        "pivot", "node", common.alias("common"), union.alias("union")).select(
        "pivot", "node", (F.col("common") * 100 >= percent * F.col("union")).alias("near"), (1 - F.col("common") / F.col("union")).alias("distance"))
    return guessed.join(measured, ["pivot", "node"], "left").select(
        "pivot", "node", "size", "sketch", F.coalesce("near", F.lit(False)).alias("near"),
        F.coalesce("distance", "low").alias("low"), F.coalesce("distance", F.lit(1.0)).alias("high"))


def classes(docs: DataFrame, length: int, percent: int, key: str, text: str) -> DataFrame:
    """(_doc, _digest, copies, n_shingles, component_id, first) of all documents; ``first`` holds for one of each class."""
    if not 70 <= percent <= 100:
        raise ValueError("percent must lie between 70 and 100")
    texts = docs.select(F.col(key).alias("doc"), F.xxhash64(F.col(text)).alias("digest"), F.col(text).alias("text"))
    known = described(texts, length).checkpoint()
    met = meetings(marked(texts, length, percent)).checkpoint()
    one = F.min_by(F.struct("copies", "doc", "digest", "size", "sketch"), F.struct("copies", "doc", "digest"))
    sets = known.where("node is not null").groupBy("node").agg(one.alias("one")).select("node", "one.*")

    regions = distances(met, sets, texts, length, percent).checkpoint()
    links = regions.where("near").select(F.col("pivot").alias("a"), F.col("node").alias("b"))
    wanted = linkable(regions, percent).join(regions.drop("sketch"), ["pivot", "node"]).join(sets.select("node", "copies", "doc", "digest"), "node")
    links = links.unionByName(region_links(with_sets(texts, wanted, length), percent))

    roots = connected_components(links)
    placed = known.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = F.min(F.struct(F.col("doc").isNull().alias("nameless"), "doc", "digest"))  # a document with a key, if there is one
    leaders = placed.where("root is not null").groupBy("root").agg(least.alias("leader"))
    leads = F.col("leader.doc").eqNullSafe(F.col("doc")) & (F.col("leader.digest") == F.col("digest"))
    return placed.join(leaders, "root", "left").select(
        F.col("doc").alias("_doc"), F.col("digest").alias("_digest"), "copies", F.col("size").alias("n_shingles"),
        F.coalesce("leader.doc", "doc").alias("component_id"), (F.col("root").isNull() | leads).alias("first"))


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``n_shingles`` and ``component_id``, the smallest key that links lead to.

    Two documents are linked if their sets have at least ``percent`` hundredths
    of all their shingles in common.  The id is null if no document of a class
    has a key.
    """
    found = classes(docs, length, percent, key, text).select("_doc", "_digest", "n_shingles", "component_id")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("n_shingles", "component_id")]
    rows = docs.select(*kept, F.col(key).alias("_doc"), F.xxhash64(F.col(text)).alias("_digest"))
    return join_with_nulls(rows, found, ["_doc", "_digest"]).select(*kept, "n_shingles", "component_id")


def one_of_each_class(docs: DataFrame, length: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with a single row of each class of near duplicates, that with the smallest key."""
    first = classes(docs, length, percent, key, text).where("first").select("_doc", "_digest", F.col("copies").alias("_copies")).checkpoint()
    rows = docs.select("*", F.col(key).alias("_doc"), F.xxhash64(F.col(text)).alias("_digest"))
    found = join_with_nulls(rows, first, ["_doc", "_digest"])
    if not first.where("_copies > 1").isEmpty():
        found = found.dropDuplicates(["_doc", "_digest"])
    return found.select(*(F.col(f"`{c}`") for c in docs.columns))


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the class of documents that 85 % of its four-word shingles lead to."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs, length=4, percent=85).drop("text")

"""Benchmark passages in training documents, found by winnowing.

A window is ``WINDOW`` consecutive words of a benchmark item, or all of a
shorter item.  Of the hashes of its words the smallest is its fingerprint; the
hash puts long words first, which are rare.  A document that holds the same
window has the same fingerprint at the same place in it, so the words of all
documents are joined with the benchmark's fingerprints, and each meeting is
extended to the whole window and kept if all its words agree.  No shared
window is missed, and no text is shuffled.

The benchmark's windows go to all executors, in blocks of at most
``BLOCK_ROWS``; a larger benchmark takes more passes over the documents.

A null or empty text has no words and no hits.  Benchmark rows with a null
text match nothing; a null item id is listed as the empty string.  Every
document has the result of its own text, also if it shares its key or has none.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallsight.llm.columns import ascii_lower, let, row_id

WINDOW = 10
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLOCK_ROWS = 200_000


def words_of(text: Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII, with A to Z made small."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def word_hash(word: Column) -> Column:
    """A hash that is smaller for longer words."""
    return (F.lit(255) - F.least(F.length(word), F.lit(255))).cast("long") * (1 << 52) + F.xxhash64(word).bitwiseAND(F.lit((1 << 52) - 1))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Every window: its item, its words, and its fingerprint as a word and the number of words before it."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), words_of(F.col("text")).alias("words"))
    size = F.least(F.size("words"), F.lit(WINDOW))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - size + 1))
    windows = items.where(F.size("words") > 0).select("item_id", "words", size.alias("size"), starts.alias("start"))
    windows = windows.select("item_id", F.expr("slice(words, start, size)").alias("window")).distinct()
    hashes = lambda w: F.transform(w, word_hash)
    place = let(hashes(F.col("window")), lambda h: F.array_position(h, F.array_min(h)))
    return windows.withColumn("place", place.cast("int")).withColumn("word", F.expr("window[place - 1]"))


def shared_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Rows (doc, start, size, item_id) for each benchmark window in each document; ``docs`` has doc and words."""
    first = F.col("at") - F.col("place") + 2
    same = (first > 0) & (F.slice("words", F.greatest(first, F.lit(1)), F.size("window")) == F.col("window"))
    return docs.select("doc", "words", F.posexplode("words").alias("at", "word")).join(F.broadcast(windows), "word").where(same).select(
        "doc", (first - 1).alias("start"), F.size("window").alias("size"), "item_id")


def find_contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` (positions of words inside benchmark windows) and ``items`` (ids met).

    Columns of ``docs`` that have an output's name are replaced.
    """
    windows = benchmark_windows(benchmark).checkpoint()
    blocks = max(1, -(-windows.count() // BLOCK_ROWS))
    texts = docs.select(row_id(key, text).alias("doc"), words_of(F.col(text)).alias("words"))
    block = F.pmod(F.xxhash64("item_id", "window"), F.lit(blocks))
    found = reduce(DataFrame.unionByName, (shared_windows(texts, windows.where(block == b)) for b in range(blocks)))
    places = F.array_distinct(F.flatten(F.collect_set(F.expr("sequence(start, start + size - 1)"))))
    found = found.groupBy("doc").agg(places.alias("hits"), F.array_sort(F.collect_set("item_id")).alias("items"))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("n_words", "hits", "items")]
    rows = docs.select(*kept, row_id(key, text).alias("_doc"), F.size(words_of(F.col(text))).cast("long").alias("n_words"))
    found = found.withColumnRenamed("doc", "_doc")
    return rows.join(found, "_doc", "left").select(
        *kept, "n_words", F.coalesce("hits", F.array().cast("array<int>")).alias("hits"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    docs, items = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    hit = F.size("hits").cast("long")
    return find_contamination(docs.select("doc_id", "text"), items).select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))

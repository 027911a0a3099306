"""I-Match fingerprints: hashes of a document's terms within random parts of a lexicon.

The lexicon holds the terms whose document frequency lies in a band: common
enough not to be a slip, rare enough to tell documents apart.  On several
levels its terms are dealt at random to subsets: all of them on the first
level, and half as many on each level as on the one before.  For every subset,
a document's distinct terms in it are sorted and hashed.
Equal texts have equal fingerprints; the share of equal hashes tells how alike
two texts are, from small edits (dense subsets) to large ones (sparse ones).

A null text counts as empty.  Texts without a lexicon term are fingerprinted
as a whole.  Columns of the documents that have an output's name are
replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallsight.llm.columns import let

#: Shares of all documents that a lexicon term must occur in.
BAND = (0.001, 0.1)
LEVELS, SUBSETS = 7, 16


def terms(text: Column) -> Column:
    """Distinct words of a text in small letters."""
    return F.array_remove(F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+")), "")


def lexicon(docs: DataFrame, band: tuple[float, float] = BAND, text: str = "text") -> DataFrame:
    """Terms within the band, as column ``term``.

    A document has few distinct terms, so at most (mean terms per document) /
    (lower end of the band) terms qualify, however many documents there are.
    """
    total = docs.count()
    counts = docs.select(F.explode(terms(F.col(text))).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    return counts.where(F.col("n").between(max(2, band[0] * total), max(2, band[1] * total))).select("term").checkpoint()


def subset_hashes(found: Column) -> Column:
    """One hash for every subset of every level, empty for a subset without terms; ``found`` has sorted term hashes."""
    quarters = F.sequence(F.lit(0).cast("long"), F.lit(3).cast("long"))
    digest = lambda hs: F.when(F.size(hs) > 0, F.right(F.hex(F.xxhash64(hs)), F.lit(6))).otherwise("")

    def quarter(hs: Column, shift: int, j: Column) -> Column:
        return F.filter(hs, lambda h: F.shiftright(h, shift).bitwiseAND(F.lit(3)) == j)

    def level(k: int) -> Column:
        # Dealt to four parts and each again to four, which takes half the steps of sixteen at once.
        inside = F.filter(found, lambda h: h.bitwiseAND(F.lit((1 << k) - 1)) == 0) if k else found
        return let(inside, lambda hs: F.flatten(F.transform(quarters, lambda i: let(quarter(hs, 10 + 4 * k, i), lambda part: F.transform(
            quarters, lambda j: let(quarter(part, 8 + 4 * k, j), digest))))))

    return F.flatten(F.array(*(level(k) for k in range(LEVELS))))


def fingerprint(docs: DataFrame, words: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """Rows (*keys, fingerprint), given the lexicon; the keys must tell the documents apart."""
    # The lexicon's size doesn't grow with the corpus, see ``lexicon``.
    known = F.broadcast(words.select("term", F.lit(True).alias("_known")))
    rows = docs.select(*keys, F.xxhash64(F.coalesce(text, F.lit(""))).alias("_whole"), F.posexplode_outer(terms(F.col(text))).alias("_at", "term"))
    # A text's first term stays even if the lexicon lacks it, so that every text has a row.
    rows = rows.join(known, "term", "left").where("_known or coalesce(_at, 0) = 0")
    found = rows.groupBy(*keys, "_whole").agg(F.array_sort(F.collect_list(F.when(F.col("_known"), F.xxhash64("term")))).alias("_found"))
    return found.select(*keys, F.when(F.size("_found") == 0, F.concat(F.lit("="), F.hex("_whole"))).otherwise(
        F.array_join(subset_hashes(F.col("_found")), ".")).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share, 0 to 1, of equal hashes in the levels on which subsets hold about one term or none."""
    filled = lambda p: (p["a"] != "") | (p["b"] != "")
    pairs = F.arrays_zip(F.split(a, r"\.").alias("a"), F.split(b, r"\.").alias("b"))

    def share(ps: Column) -> Column:
        used = F.filter(F.sequence(F.lit(0), F.lit(LEVELS - 1)), lambda k: F.size(F.filter(
            F.slice(ps, k * SUBSETS + 1, SUBSETS), filled)) <= SUBSETS * 3 // 4)
        first = F.coalesce(F.get(used, F.lit(0)), F.lit(LEVELS - 1))
        rest = F.filter(F.slice(ps, first * SUBSETS + 1, LEVELS * SUBSETS), filled)
        return F.coalesce(F.try_divide(F.size(F.filter(rest, lambda p: p["a"] == p["b"])), F.size(rest)), F.lit(0.0))

    return F.when(a == b, F.lit(1.0)).when(a.startswith("=") | b.startswith("="), F.lit(0.0)).otherwise(let(pairs, share))

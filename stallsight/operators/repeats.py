"""Uploads that repeat another upload, exactly or nearly.

Lines are hashed where they are read, so that neither remarks nor any other
text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallsight.operators.uploads import report_periods
from stallsight.sources.storage import durable

#: Row numbers whose lines are hashed together, the leaves of an upload's hash tree.
BLOCK_ROWS = 4096


def every_upload(stored: DataFrame, pending: DataFrame) -> DataFrame:
    """Valid rent rolls of both manifests: upload_id, pending, portfolio, period, uploaded_at."""
    rows = [report_periods(u, require_rows=False).select("upload_id", F.lit(p).alias("pending"), "portfolio", "period", "uploaded_at")
            for u, p in ((stored, False), (pending, True))]
    return rows[0].unionByName(rows[1])


def beside_pending(uploads: DataFrame) -> DataFrame:
    """The pending uploads, and the stored ones of the same portfolio and month: no others can hold what they repeat."""
    month = Window.partitionBy("portfolio", "period")
    return uploads.withColumn("beside", F.max("pending").over(month)).where("beside").drop("beside")


def line_digest(rows: DataFrame, leave_out: tuple[str, ...]) -> Column:
    """SHA-256 of a line's columns in the order of their names; nulls differ from every text."""
    def part(name: str) -> Column:
        kind = dict(rows.dtypes)[name]
        value = F.col(name) + F.lit(0.0) if kind == "double" else F.col(name)  # makes -0.0 equal to 0.0
        text = value.cast("string")
        return F.coalesce(F.concat(F.length(text), F.lit(":"), text), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*(part(c) for c in sorted(rows.columns) if c not in leave_out)), 256))


def upload_fingerprints(rows: DataFrame) -> DataFrame:
    """(upload_id, lines, fingerprint) of the uploads' distinct lines, whatever order they were delivered in.

    Line digests are hashed by block of row numbers, then the blocks' digests
    by upload, so no task needs a whole report.
    """
    together = lambda digests: F.unhex(F.sha2(F.array_join(F.transform(F.array_sort(digests), F.hex), ""), 256))
    blocks = (rows.select("upload_id", F.floor(F.col("row_no") / BLOCK_ROWS).alias("block"), line_digest(rows, ("upload_id",)).alias("line"))
              .groupBy("upload_id", "block").agg(F.collect_set("line").alias("lines")))
    return (blocks.select("upload_id", F.size("lines").alias("n"), together(F.col("lines")).alias("digest"))
            .groupBy("upload_id").agg(F.sum("n").alias("lines"), F.hex(together(F.collect_list("digest"))).alias("fingerprint")))


def line_fingerprints(uploads: DataFrame, stored_rows: DataFrame, pending_rows: DataFrame) -> DataFrame:
    """Every valid upload with its fingerprint and the earliest upload of its portfolio and month with the same lines.

    Uploads without lines repeat nothing.  ``uploads`` comes from :func:`every_upload`.
    """
    prints = [upload_fingerprints(r).withColumn("pending", F.lit(p)) for r, p in ((stored_rows, False), (pending_rows, True))]
    found = (uploads.join(prints[0].unionByName(prints[1]), ["upload_id", "pending"], "left")
             .withColumns({"lines": F.coalesce("lines", F.lit(0).cast("long")), "fingerprint": F.coalesce("fingerprint", F.sha2(F.lit(""), 256))}))
    same = Window.partitionBy("portfolio", "period", "fingerprint").orderBy("uploaded_at", "upload_id")
    repeats = (F.row_number().over(same) > 1) & (F.col("lines") > 0)
    return (found.withColumn("repeats_upload_id", F.when(repeats, F.first("upload_id").over(same)))
            .select("upload_id", "pending", "portfolio", "period", "lines", "fingerprint", "repeats_upload_id",
                    F.col("repeats_upload_id").isNotNull().alias("is_repeat")))


def misfiled_reports(uploads: DataFrame, stored_rows: DataFrame, pending_rows: DataFrame, min_share: float = 0.9) -> DataFrame:
    """Pairs of uploads for different months or portfolios that share nearly all of their lines.

    Two sets with so large a share have one of their rarest lines in common:
    of n lines, the rarest ``n - ceil(min_share * n) + 1``.  Only pairs that
    meet there are compared in full.  Lines are compared by 128 bits of their
    digest, as each is shuffled several times.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must lie above 0 and not above 1")
    lines = None
    for rows, pending in ((stored_rows, False), (pending_rows, True)):
        part = (rows.filter(F.col("code").isNotNull())
                .select("upload_id", F.lit(pending).alias("pending"), F.substring(line_digest(rows, ("upload_id", "row_no")), 1, 16).alias("line")))
        lines = part if lines is None else lines.unionByName(part)
    lines = durable(lines.join(uploads.select("upload_id", "pending"), ["upload_id", "pending"], "left_semi").distinct())
    sizes = lines.groupBy("upload_id", "pending").agg(F.count("*").alias("size"))
    known = uploads.join(sizes, ["upload_id", "pending"]).select(
        F.struct("uploaded_at", "upload_id", "pending").alias("u"), "upload_id", "pending", "portfolio", "period", "size")
    uses = lines.groupBy("line").agg(F.count("*").alias("uses")).filter(F.col("uses") > 1)
    rarest = Window.partitionBy("upload_id", "pending").orderBy(F.coalesce("uses", F.lit(1)), "line")
    # Rounding must not shorten the prefix, hence the small allowance.
    needed = F.ceil(F.col("size") * min_share - 1e-6)
    rare = (lines.join(uses, "line", "left").withColumn("place", F.row_number().over(rarest))
            .join(known, ["upload_id", "pending"])
            .filter((F.col("place") <= F.col("size") - needed + 1) & F.col("uses").isNotNull())
            .select("line", "u", "portfolio", "period", "size"))
    late, early = (rare.select("line", *(F.col(c).alias(f"{side}_{c}") for c in ("u", "portfolio", "period", "size"))) for side in ("late", "early"))
    alike = (F.least("late_size", "early_size") >= F.greatest("late_size", "early_size") * min_share - 1e-6)
    pairs = (late.join(early, "line")
             .filter((F.col("late_u") > F.col("early_u")) & alike
                     & ((F.col("late_portfolio") != F.col("early_portfolio")) | (F.col("late_period") != F.col("early_period"))))
             .drop("line").distinct())
    of = lambda side: lines.select(F.col("upload_id").alias(f"{side}_id"), F.col("pending").alias(f"{side}_pending"), "line")
    keyed = pairs.select("*", *(F.col(f"{s}_u.{c}").alias(f"{s}_{n}") for s in ("late", "early") for c, n in (("upload_id", "id"), ("pending", "pending"))))
    common = (keyed.join(of("late"), ["late_id", "late_pending"]).join(of("early"), ["early_id", "early_pending", "line"])
              .groupBy(*keyed.columns).agg(F.count("*").alias("common")))
    share = F.col("common") / (F.col("late_size") + F.col("early_size") - F.col("common"))
    return (common.withColumn("share", share).filter(F.col("share") >= min_share)
            .select(F.col("late_id").alias("upload_id"), F.col("late_portfolio").alias("portfolio"), F.col("late_period").alias("period"),
                    F.col("early_id").alias("like_upload_id"), F.col("early_portfolio").alias("like_portfolio"),
                    F.col("early_period").alias("like_period"), "share"))

"""Descriptive statistics of KPI and lease tables.

Exact quantiles use :func:`exact_quantiles`: values are first counted per
``(group, value)`` (a map-side combined aggregate), and the order statistics
are then found with a running sum over the *distinct* values of a group.
Rents, terms and KPI percentages repeat heavily, so no task ever holds a
group's raw rows, and the answer is still exact (linear interpolation
between order statistics).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallsight.operators.kpis import KPI_METRICS


def exact_quantiles(df: DataFrame, groups: list[str], value: str,
                    quantiles: dict[str, float]) -> DataFrame:
    """Interpolated quantiles of ``value`` per group, one output column per entry.

    For ``n`` values and quantile ``q`` the position is ``h = (n - 1) q``
    counting from 0; the result is ``v[floor h] + (h - floor h) *
    (v[ceil h] - v[floor h])``.  Null values are ignored; groups without
    values give no row.  ``n`` is returned as well.
    """
    counted = (df.filter(F.col(value).isNotNull())
               .groupBy(*groups, value).agg(F.count("*").alias("_c")))
    ordered = Window.partitionBy(*groups).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*groups)
    ranked = (counted.withColumn("_cum", F.sum("_c").over(ordered))
              .withColumn("_n", F.sum("_c").over(whole)))
    aggs = [F.first("_n").alias("n")]
    for name, q in quantiles.items():
        h = (F.col("_n") - 1) * F.lit(q)
        aggs.append(F.min(F.when(F.col("_cum") > F.floor(h), F.col(value))).alias(f"{name}__lo"))
        aggs.append(F.min(F.when(F.col("_cum") > F.ceil(h), F.col(value))).alias(f"{name}__hi"))
        aggs.append(F.first(h - F.floor(h)).alias(f"{name}__f"))
    out = ranked.groupBy(*groups).agg(*aggs)
    cols = [F.col(g) for g in groups] + [F.col("n")]
    for name in quantiles:
        lo, hi, frac = F.col(f"{name}__lo"), F.col(f"{name}__hi"), F.col(f"{name}__f")
        cols.append((lo + frac * (hi - lo)).alias(name))
    return out.select(*cols)


def column_profile(df: DataFrame) -> DataFrame:
    """Type, non-null count and row count of every column, in one pass."""
    counts = df.agg(F.count("*").alias("__rows"), *[F.count(F.col(c)).alias(c) for c in df.columns])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("data_type"),
                                 F.col(c).cast("long").alias("non_null"))
                        for c, t in df.dtypes])
    return counts.select(F.inline(entries), F.col("__rows").alias("rows"))


def _stack_metrics(kpis: DataFrame, metrics: list[str]) -> DataFrame:
    return kpis.select("category", "period", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])))


def summary_stats(kpis: DataFrame, metrics: list[str] = KPI_METRICS) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per category, month and metric."""
    long = _stack_metrics(kpis, metrics)
    keys = ["category", "period", "metric"]
    moments = long.groupBy(*keys).agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    quart = exact_quantiles(long, keys, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return (moments.join(quart, keys)
            .select(*keys, F.col("n").cast("long").alias("n"), "mean", "stddev", "min", "q1", "median", "q3", "max"))


def correlation_matrix(kpis: DataFrame, metrics: list[str] = KPI_METRICS,
                       by: str = "category") -> DataFrame:
    """Pearson correlation of every ordered metric pair per group.

    ``covar_samp / (stddev_a * stddev_b)`` with a safe division: a constant
    column or fewer than two rows gives null.  One aggregation computes all
    pairs, so the KPI table is read once.
    """
    aggs = [F.count("*").alias("n")]
    for i, a in enumerate(metrics):
        aggs.append(F.stddev_samp(F.col(a).cast("double")).alias(f"sd_{i}"))
        for j in range(i + 1, len(metrics)):
            aggs.append(F.covar_samp(F.col(a).cast("double"), F.col(metrics[j]).cast("double")).alias(f"cv_{i}_{j}"))
    stats = kpis.groupBy(by).agg(*aggs)
    entries = []
    for i, a in enumerate(metrics):
        for j, b in enumerate(metrics):
            sd_a, sd_b = F.col(f"sd_{i}"), F.col(f"sd_{j}")
            valid = sd_a.isNotNull() & sd_b.isNotNull() & (sd_a > 0) & (sd_b > 0)
            if i == j:
                r = F.when(valid, F.lit(1.0))
            else:
                cv = F.col(f"cv_{min(i, j)}_{max(i, j)}")
                raw = F.try_divide(cv, sd_a * sd_b)
                r = F.when(valid, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))
            entries.append(F.struct(F.lit(a).alias("metric_a"), F.lit(b).alias("metric_b"), r.alias("r")))
    return stats.select(by, F.inline(F.array(*entries)), "n").select(by, "metric_a", "metric_b", "n", "r")


def histogram(df: DataFrame, groups: list[str], value: str, bins: int = 10) -> DataFrame:
    """Equal-width bins from min to max per group, empty bins included.

    Bin ``i`` covers ``[lower, upper)``; the last bin also holds the maximum.
    A constant group uses the range ``[v - 0.5, v + 0.5]`` and falls in the
    bin that starts in its middle.
    """
    rng = (df.groupBy(*groups).agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
           .withColumn("start", F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")))
           .withColumn("stop", F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")))
           .withColumn("width", (F.col("stop") - F.col("start")) / F.lit(float(bins))))
    idx = F.when(F.col("lo") == F.col("hi"), F.lit(bins // 2)).otherwise(
        F.least(F.lit(bins - 1), F.floor((F.col(value) - F.col("start")) / F.col("width")).cast("int")))
    counts = (df.join(rng.select(*groups, "lo", "hi", "start", "width"), groups)
              .groupBy(*groups, idx.alias("bin")).agg(F.count("*").alias("count")))
    grid = rng.select(*groups, "start", "width", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(counts, groups + ["bin"], "left")
            .select(*groups, "bin",
                    (F.col("start") + F.col("bin") * F.col("width")).alias("lower"),
                    (F.col("start") + (F.col("bin") + 1) * F.col("width")).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def density_curve(df: DataFrame, groups: list[str], value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on a grid per group, bandwidth ``s * n^(-1/5)``.

    Values are first counted per distinct value, so the grid join costs
    ``points x distinct values`` per group rather than ``points x rows``.
    """
    stats = (df.groupBy(*groups)
             .agg(F.count(value).alias("n"), F.stddev_samp(value).alias("s"),
                  F.min(value).alias("lo"), F.max(value).alias("hi"))
             .filter((F.col("n") >= 2) & (F.col("s") > 0))
             .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))))
    step = (F.col("hi") - F.col("lo") + 6 * F.col("h")) / F.lit(float(points - 1))
    grid = stats.select(*groups, "n", "h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
                        (F.col("lo") - 3 * F.col("h")).alias("x0"), step.alias("step"))
    grid = grid.withColumn("x", F.col("x0") + F.col("point") * F.col("step"))
    values = df.filter(F.col(value).isNotNull()).groupBy(*groups, F.col(value).alias("v")).agg(F.count("*").alias("c"))
    z = (F.col("x") - F.col("v")) / F.col("h")
    kernel_sum = F.sum(F.col("c") * F.exp(-(z * z) / 2))
    norm = F.first("n") * F.first("h") * F.lit(math.sqrt(2 * math.pi))
    return (grid.join(values, groups)
            .groupBy(*groups, "point", "x").agg((kernel_sum / norm).alias("density"))
            .select(*groups, F.col("point").cast("int").alias("point"), "x", "density"))


def approx_quantiles(df: DataFrame, groups: list[str], value: str,
                     quantiles=(0.1, 0.25, 0.5, 0.75, 0.9), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketches merged across partitions).

    The result is always one of the group's values, with rank error at most
    ``n / accuracy``.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return (df.groupBy(*groups)
            .agg(F.percentile_approx(value, qs, accuracy).alias("v"))
            .select(*groups, F.inline(F.arrays_zip(qs.alias("quantile"), F.col("v").alias("value")))))


def approx_distinct(df: DataFrame, groups: list[Column | str], key: Column, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct keys per group (relative standard deviation ``rsd``)."""
    return df.groupBy(*groups).agg(F.approx_count_distinct(key, rsd).alias("distinct_units"))

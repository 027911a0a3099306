"""Spark session settings suited to these jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def get_session(master: str | None = None, shuffle_partitions: int | None = None,
                app_name: str = "stallsight") -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster leave ``master`` unset so the launcher decides.  Adaptive
    execution re-plans joins at run time: a side whose measured size is
    under ``spark.sql.autoBroadcastJoinThreshold`` is broadcast, anything
    larger stays a sort-merge join, and skewed partitions are split.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (b.config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()

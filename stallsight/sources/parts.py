"""Tables kept in parts, such as months, in which a part is replaced whole or not at all.

A write puts its parts into a new folder that no reader knows yet.  One small
file, which appears in a single step, then names that folder as the place of
those parts.  A job that stops before this step leaves the table as it was,
and the parts that a write doesn't name keep their files.  There is one
writer at a time.  Replaced files stay on disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallsight.sources.storage import create_empty

LOG = "number long, part string, folder string, source string"


class PartTable:
    """A table under ``path`` with the columns of ``schema`` (DDL), in parts by the never-null column ``by``."""

    def __init__(self, spark: SparkSession, path: str, schema: str, by: str = "period"):
        self.spark, self.path, self.schema, self.by = spark, path.rstrip("/"), schema, by
        self.columns = spark.createDataFrame([], schema).columns
        create_empty(spark, f"{self.path}/log/first", LOG)

    def parts(self) -> DataFrame:
        """(``by``, number, folder, source) of every part ever written, as of its last write; no folder: now empty."""
        log = self.spark.read.schema(LOG).option("recursiveFileLookup", "true").parquet(f"{self.path}/log")
        last = log.groupBy("part").agg(F.max_by(F.struct("number", "folder", "source"), "number").alias("last")).select("part", "last.*")
        kind = dict(self.spark.createDataFrame([], self.schema).dtypes)[self.by]
        return last.withColumn("part", F.col("part").cast(kind)).withColumnRenamed("part", self.by)

    def read(self) -> DataFrame:
        """All rows of the table as it is now; later writes don't change what is returned."""
        places = [f"{self.path}/data/write={r['folder']}/{self.by}={r[self.by]}" for r in self.parts().where("folder is not null").collect()]
        if not places:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(f"{self.schema}, write string").option("basePath", f"{self.path}/data").parquet(*places)
        return rows.select(*self.columns)

    def outdated(self, sources: DataFrame) -> DataFrame:
        """Rows (``by``, source) of ``sources`` whose part is missing here or was made from something else."""
        known = self.parts().select(self.by, F.col("source").alias("_known"))
        return sources.join(known, self.by, "left").where(~F.col("_known").eqNullSafe(F.col("source"))).select(self.by, "source")

    def replace(self, rows: DataFrame, sources: DataFrame) -> None:
        """Make ``rows`` the content of the parts in ``sources`` (``by``, source); a part without rows becomes empty."""
        folder = f"w{uuid.uuid4().hex}"
        place = f"{self.path}/data/write={folder}"
        rows.select(*self.columns).hint("rebalance", self.by).write.partitionBy(self.by).parquet(place)
        written = self.spark.read.schema(self.schema).parquet(place).select(self.by).distinct().withColumn("folder", F.lit(folder))
        number = self.parts().agg(F.coalesce(F.max("number") + 1, F.lit(0))).first()[0]
        entry = sources.join(written, self.by, "left").select(
            F.lit(number).cast("long").alias("number"), F.col(self.by).cast("string").alias("part"), "folder", "source")
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/log")

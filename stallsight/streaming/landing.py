"""Shared pieces of the streaming jobs.

Each job reads its raw tables with ``readStream``, tags every row with its
source table and unions them into one stream, so a single query (and a
single checkpoint) orders all micro-batches.  ``foreachBatch`` first lands
the batch: each source's rows are written to ``landed/<source>/batch_id=<n>``
with overwrite, so a batch replayed after a restart replaces its own files
and nothing is doubled or lost.  The job then restates only the outputs the
batch touched, recomputed from everything landed so far with the same
batch operators the offline jobs use.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stallsight.sources.storage import durable, path_exists

SOURCE = "_source"


def table_stream(spark: SparkSession, folder: str, file_glob: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of one table (files matching ``file_glob`` in ``folder``)."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def tagged_union(streams: dict[str, DataFrame]) -> DataFrame:
    """One stream holding the rows of several tables, each tagged with its source name."""
    out = None
    for name, df in streams.items():
        tagged = df.withColumn(SOURCE, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


class LandingStore:
    """Append-only landed copies of raw tables, one folder per micro-batch."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas
        for name, schema in schemas.items():
            if not path_exists(spark, self._path(name, -1)):
                spark.createDataFrame([], schema).write.mode("overwrite").parquet(self._path(name, -1))

    def _path(self, name: str, batch_id: int) -> str:
        return f"{self.root}/landed/{name}/batch_id={batch_id}"

    def land(self, batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        parts = {}
        for name, schema in self.schemas.items():
            part = batch.filter(F.col(SOURCE) == name).select(*[F.col(f.name) for f in schema.fields])
            part.write.mode("overwrite").parquet(self._path(name, batch_id))
            parts[name] = self.spark.read.schema(schema).parquet(self._path(name, batch_id))
        return parts

    def read(self, name: str, uploads: DataFrame | None = None) -> DataFrame:
        """What landed for a table, all of it or that of ``uploads``, copies across batches removed."""
        schema = self.schemas[name]
        cols = [f.name for f in schema.fields]
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/landed/{name}").select(*cols)
        if uploads is not None:  # before copies are looked for, so that older uploads aren't shuffled
            rows = rows.join(uploads.select("upload_id"), "upload_id", "left_semi")
        return rows.dropDuplicates()


def run_available(stream: DataFrame, checkpoint: str,
                  handle: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now, one micro-batch at a time, then stop."""
    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def overwrite_partitions(df: DataFrame, path: str, by: list[str], touched: DataFrame) -> None:
    """Replace every partition named in ``touched`` with its rows of ``df``; others keep their files.

    A partition without rows now gets one row whose other columns are null,
    which takes the place of the old rows; ``filled`` leaves such rows out.
    """
    df = durable(df)
    emptied = touched.select(*by).distinct().join(df.select(*by).distinct(), by, "left_anti")
    (df.unionByName(emptied, allowMissingColumns=True)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


def filled(table: DataFrame, key: str) -> DataFrame:
    """A table kept by ``overwrite_partitions`` without the rows that stand for empty partitions."""
    return table.where(F.col(key).isNotNull())

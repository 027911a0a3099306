"""Streaming jobs reach the batch result whatever the arrival order, and survive restarts."""

import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stallsight.plans import jobs as J
from stallsight.sources.storage import job_folder, path_exists
from stallsight.streaming import jobs as S

from compare import assert_same_rows


def _split(src: str, dst: str, name: str, parts: int, reverse: bool = False) -> list[str]:
    """Write a table as several files; later files may hold earlier uploads."""
    table = pq.read_table(f"{src}/{name}.parquet")
    df = table.to_pandas()
    order = df["upload_id"].rank(method="dense").astype(int) % parts
    paths = []
    for k in range(parts):
        chunk = df[order == (parts - 1 - k if reverse else k)]
        path = f"{dst}/{name}-{k:02d}.parquet"
        pq.write_table(pa.Table.from_pandas(chunk, schema=table.schema, preserve_index=False), path)
        paths.append(path)
    return paths


def _batch(spark, df, job, base):
    return job(spark, base).toPandas(), df


def test_leases_and_kpis_out_of_order_with_restart(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="work-")
    # Lines arrive first, in several files, before any manifest row.
    _split(src, landing, "rent_roll_rows", 3, reverse=True)
    early = S.stream_report_leases(spark, landing, f"{work}/leases", max_files_per_trigger=1)
    assert early.count() == 0
    _split(src, landing, "file_uploads", 2)
    leases = S.stream_report_leases(spark, landing, f"{work}/leases", max_files_per_trigger=1)
    expected, got = _batch(spark, leases, J.ingest_rent_rolls, src)
    assert_same_rows(got, expected)
    before = leases.count()
    again = S.stream_report_leases(spark, landing, f"{work}/leases", max_files_per_trigger=1)
    assert again.count() == before
    kpis = S.stream_monthly_kpis(spark, landing, f"{work}/kpis", max_files_per_trigger=1)
    expected, got = _batch(spark, kpis, J.monthly_kpis, src)
    assert_same_rows(got, expected)


def test_price_books_late_older_book_does_not_win(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    landing = tempfile.mkdtemp(prefix="landing-")
    _split(src, landing, "file_uploads", 3, reverse=True)
    _split(src, landing, "parking_rev", 2, reverse=True)
    _split(src, landing, "storage_rev", 2)
    got = S.stream_price_book_upserts(spark, landing, tempfile.mkdtemp(prefix="work-"), max_files_per_trigger=1)
    expected, got = _batch(spark, got, J.ingest_price_books, src)
    assert_same_rows(got, expected)


def test_verdicts_once_per_upload_with_repeats(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    landing = tempfile.mkdtemp(prefix="landing-")
    _split(src, landing, "file_uploads", 2)
    # The same manifest rows delivered a second time.
    pq.write_table(pq.read_table(f"{src}/file_uploads.parquet"), f"{landing}/file_uploads-99.parquet")
    work = tempfile.mkdtemp(prefix="work-")
    got = S.stream_upload_validation(spark, landing, work, max_files_per_trigger=1)
    assert got.groupBy("upload_id").count().filter(F.col("count") > 1).count() == 0
    assert_same_rows(got, J.validate_uploads(spark, src).toPandas())
    before = got.count()
    assert S.stream_upload_validation(spark, landing, work).count() == before


def test_a_month_restated_without_rows_loses_its_old_ones(spark, tmp_path):
    from stallsight.streaming.landing import filled, overwrite_partitions
    schema = "unit string, period string"
    rows = spark.createDataFrame([("u1", "2023-05"), ("u2", "2023-06")], schema)
    overwrite_partitions(rows, str(tmp_path / "t"), ["period"], rows)
    overwrite_partitions(rows.where("false"), str(tmp_path / "t"), ["period"], rows.where("unit = 'u1'"))
    left = filled(spark.read.parquet(str(tmp_path / "t")), "unit").collect()
    assert [r["unit"] for r in left] == ["u2"]


def test_a_second_run_with_default_folders_resumes(spark, data_dir, tmp_path):
    table = pq.read_table(f"{data_dir}/sf0.001/file_uploads.parquet")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), tmp_path / "file_uploads-0.parquet")
    first = [r["upload_id"] for r in S.stream_upload_validation(spark, str(tmp_path)).collect()]
    pq.write_table(table.slice(half), tmp_path / "file_uploads-1.parquet")
    both = [r["upload_id"] for r in S.stream_upload_validation(spark, str(tmp_path)).collect()]
    assert sorted(first) == sorted(table["upload_id"].to_pylist()[:half])
    assert sorted(both) == sorted(table["upload_id"].to_pylist())
    assert path_exists(spark, f"{job_folder(spark, 'stream_upload_validation', str(tmp_path))}/verdicts/batch_id=1")

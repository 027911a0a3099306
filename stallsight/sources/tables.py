"""Readers for the raw upload tables.

A portfolio lands four tables: the upload manifest, the printed lines of
rent-roll sheets and the rows of the two price-book sheets.  Each is read
lazily from Parquet so that Catalyst can prune columns and push filters into
the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("file_uploads", "rent_roll_rows", "parking_rev", "storage_rev")

# Declared layouts of the raw tables, used wherever a reader must not infer
# them (streams start before every table has a file).
RAW_SCHEMAS = {
    "file_uploads": (
        "upload_id bigint, portfolio string, file_name string, kind string, uploaded_at timestamp_ntz, "
        "byte_size bigint, sheets array<struct<name:string,header_row:int,cells:array<string>>>, "
        "year_inputs array<string>"),
    "rent_roll_rows": (
        "upload_id bigint, row_no int, code string, description string, market_rent double, "
        "current_rent double, lease_from string, lease_to string, tenant string, deposit double, "
        "balance double, remarks string"),
    "parking_rev": (
        "upload_id bigint, row_no int, property_code string, province string, "
        "average_garage array<double>, average_surface array<double>"),
    "storage_rev": (
        "upload_id bigint, row_no int, property_code string, province string, property_name string, "
        "monthly array<struct<occupied_units:double,revenue:double>>, units_available double, "
        "occupied_units double, res_taking_share double, "
        "yearly array<struct<current_charge:string,comp_1:string,comp_2:string,comp_3:string,"
        "comp_4:string,remarks:string>>"),
}


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read one table stored as ``<base_path>/<name>.parquet``."""
    return spark.read.parquet(f"{base_path.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Sources:
    """The raw tables of one landing area."""

    file_uploads: DataFrame
    rent_roll_rows: DataFrame
    parking_rev: DataFrame
    storage_rev: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base_path: str) -> "Sources":
        return cls(*(read_table(spark, base_path, n) for n in TABLE_NAMES))

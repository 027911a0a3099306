"""Streaming jobs that keep verdicts, leases, KPIs and competitor prices current.

Every job takes ``(spark, base_path)``: the folder whose ``<table>.parquet``
files arrive over time.  It processes everything available, then returns the
maintained table read back from storage.  State lives under
``spark.checkpoint.dir`` (stream checkpoints, landed batches and outputs),
so a restarted job resumes from its checkpoint: a replayed batch overwrites
its own landed files and restates the same outputs, neither doubling nor
losing rows.

Arrival order does not matter: a rent-roll line that lands before its
upload's manifest row is simply not used until the manifest row lands, at
which point that portfolio-month is restated from everything landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stallsight.operators import competitors as comp
from stallsight.operators import kpis as K
from stallsight.operators import leases as L
from stallsight.operators import reports as R
from stallsight.operators import uploads as U
from stallsight.sources.storage import create_empty, durable, job_folder
from stallsight.sources.tables import RAW_SCHEMAS
from stallsight.streaming.landing import (LandingStore, filled, overwrite_partitions, run_available,
                                          table_stream, tagged_union)

LEASE_SCHEMA = ("upload_id bigint, row_no int, property_code string, unit_code string, category string, "
                "market_rent double, current_rent double, lease_from date, lease_to date, "
                "period date, portfolio string")
KPI_SCHEMA = ("property_code string, category string, total_units bigint, occupied_units bigint, "
              "occupancy_pct double, new_leases bigint, ending_leases bigint, market_price double, "
              "current_price double, turnover_pct double, ending_lease_rate_pct double, period date")
VERDICT_SCHEMA = "upload_id bigint, kind string, ok boolean, reason string"
COMP_SCHEMA = "property_code string, category string, year int, comp_price double, upload_id bigint"


def _schemas(spark: SparkSession, base_path: str, names: list[str]) -> dict:
    return {n: StructType.fromDDL(RAW_SCHEMAS[n]) for n in names}


def _source(spark: SparkSession, base_path: str, schemas: dict, max_files: int | None = None) -> DataFrame:
    """Each table arrives as files named ``<table>*.parquet`` in ``base_path``."""
    return tagged_union({n: table_stream(spark, base_path, f"{n}*.parquet", s, max_files)
                         for n, s in schemas.items()})


def _valid_months(manifest: DataFrame) -> DataFrame:
    """(portfolio, period) of valid rent rolls in a manifest slice."""
    return (U.report_periods(manifest, require_rows=False)
            .select("portfolio", "period").distinct())


# --- verdicts ----------------------------------------------------------------

def stream_upload_validation(spark: SparkSession, base_path: str, work_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """One verdict per upload, kept as manifest rows stream in (repeats ignored)."""
    work = work_dir or job_folder(spark, "stream_upload_validation", base_path)
    schemas = _schemas(spark, base_path, ["file_uploads"])
    store = LandingStore(spark, work, schemas)
    out = f"{work}/verdicts"
    create_empty(spark, f"{out}/batch_id=-1", VERDICT_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        landed = store.land(batch, batch_id)["file_uploads"]
        seen = (spark.read.schema(VERDICT_SCHEMA + ", batch_id long").parquet(out)
                .filter(F.col("batch_id") != batch_id).select("upload_id"))
        fresh = (U.validate_uploads(landed.dropDuplicates(["upload_id"]))
                 .join(seen, "upload_id", "left_anti"))
        fresh.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    run_available(_source(spark, base_path, schemas, max_files_per_trigger), f"{work}/checkpoint", handle)
    return spark.read.schema(VERDICT_SCHEMA + ", batch_id long").parquet(out).drop("batch_id")


# --- leases ------------------------------------------------------------------

def _restate_leases(store: LandingStore, touched: DataFrame, out: str, quarantine: str) -> None:
    manifest = store.read("file_uploads")
    touched = durable(touched)
    current = durable(U.current_uploads(U.report_periods(manifest, require_rows=False))
                      .join(touched, ["portfolio", "period"], "left_semi"))
    leases = R.lease_rows(R.line_class(R.report_lines(store.read("rent_roll_rows", current), current)))
    overwrite_partitions(leases, out, ["period", "portfolio"], touched)
    invalid = U.validate_uploads(manifest).filter(~F.col("ok")).select("upload_id", "reason")
    store.read("rent_roll_rows", invalid).join(invalid, "upload_id").write.mode("overwrite").parquet(quarantine)


def _touched_months(store: LandingStore, parts: dict) -> DataFrame:
    """Portfolio-months touched by a batch: new manifest rows, or lines of known uploads."""
    manifest = store.read("file_uploads")
    from_manifest = _valid_months(parts["file_uploads"])
    line_uploads = parts["rent_roll_rows"].select("upload_id").distinct()
    from_lines = _valid_months(manifest.join(line_uploads, "upload_id", "left_semi"))
    return from_manifest.unionByName(from_lines).distinct()


def stream_report_leases(spark: SparkSession, base_path: str, work_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Lease rows kept current as manifest rows and report lines land, a month restated on re-upload."""
    work = work_dir or job_folder(spark, "stream_report_leases", base_path)
    schemas = _schemas(spark, base_path, ["file_uploads", "rent_roll_rows"])
    store = LandingStore(spark, work, schemas)
    out, quarantine = f"{work}/leases", f"{work}/quarantined_lines"
    create_empty(spark, out, LEASE_SCHEMA, ["period", "portfolio"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        parts = store.land(batch, batch_id)
        _restate_leases(store, _touched_months(store, parts), out, quarantine)

    run_available(_source(spark, base_path, schemas, max_files_per_trigger), f"{work}/checkpoint", handle)
    return filled(spark.read.schema(LEASE_SCHEMA).parquet(out), "upload_id").select(*R.LEASE_COLUMNS)


# --- KPIs --------------------------------------------------------------------

def stream_monthly_kpis(spark: SparkSession, base_path: str, work_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly KPIs kept current; a month touched by new input is recomputed and replaced."""
    work = work_dir or job_folder(spark, "stream_monthly_kpis", base_path)
    schemas = _schemas(spark, base_path, ["file_uploads", "rent_roll_rows"])
    store = LandingStore(spark, work, schemas)
    out = f"{work}/kpis"
    create_empty(spark, out, KPI_SCHEMA, ["period"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        parts = store.land(batch, batch_id)
        periods = durable(_touched_months(store, parts).select("period").distinct())
        current = durable(U.current_uploads(U.report_periods(store.read("file_uploads"), require_rows=False))
                          .join(periods, "period", "left_semi"))
        lines = store.read("rent_roll_rows", current)
        report = R.report_lines(lines, current)
        flagged = L.lease_flags(R.lease_rows(R.line_class(report)))
        kpis = K.monthly_kpis(flagged, R.report_properties(R.header_lines(lines, current)))
        overwrite_partitions(kpis, out, ["period"], periods)

    run_available(_source(spark, base_path, schemas, max_files_per_trigger), f"{work}/checkpoint", handle)
    return filled(spark.read.schema(KPI_SCHEMA).parquet(out), "property_code").select(*K.KPI_COLUMNS)


# --- competitor prices -------------------------------------------------------

def stream_price_book_upserts(spark: SparkSession, base_path: str, work_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Competitor price table merged by key as price books land, the newest book winning.

    Each batch rewrites the table as a new version: keys of properties named
    by the books the batch touched are recomputed from every landed valid
    book, all other keys are carried over unchanged.  A late-arriving older
    book therefore never displaces a newer book's value.
    """
    work = work_dir or job_folder(spark, "stream_price_book_upserts", base_path)
    names = ["file_uploads", "parking_rev", "storage_rev"]
    schemas = _schemas(spark, base_path, names)
    store = LandingStore(spark, work, schemas)
    table = f"{work}/competitor_prices"
    create_empty(spark, f"{table}/version=-1", COMP_SCHEMA)

    def latest_version(exclude: int) -> DataFrame:
        versions = spark.read.schema(COMP_SCHEMA + ", version long").parquet(table)
        top = versions.filter(F.col("version") != exclude).agg(F.max("version")).first()[0]
        return versions.filter(F.col("version") == top).drop("version")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parts = store.land(batch, batch_id)
        manifest, park, stor = (store.read(n) for n in names)
        books = (parts["file_uploads"].select("upload_id")
                 .unionByName(parts["parking_rev"].select("upload_id"))
                 .unionByName(parts["storage_rev"].select("upload_id")).distinct())
        props = (park.join(books, "upload_id", "left_semi").select("property_code")
                 .unionByName(stor.join(books, "upload_id", "left_semi").select("property_code"))
                 .filter(F.col("property_code").isNotNull()).distinct())
        fresh = comp.ingest_price_books(manifest, park.join(props, "property_code", "left_semi"),
                                        stor.join(props, "property_code", "left_semi"))
        kept = latest_version(batch_id).join(props, "property_code", "left_anti")
        kept.unionByName(fresh).write.mode("overwrite").parquet(f"{table}/version={batch_id}")

    run_available(_source(spark, base_path, schemas, max_files_per_trigger), f"{work}/checkpoint", handle)
    return latest_version(-2)

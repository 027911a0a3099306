"""Upload manifest checks: verdicts, the report-month catalogue and its gaps.

The manifest holds one row per uploaded file, so it is small next to the
report lines; every operator here is a projection, a small window or an
aggregate over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallsight.functions import columns as C


def _contains_all(cells, required: list[str]):
    return F.size(F.array_except(F.array(*[F.lit(c) for c in required]),
                                 F.coalesce(cells, F.array().cast("array<string>")))) == 0


def _all_sheet_cells():
    return F.flatten(F.transform(F.coalesce(F.col("sheets"), F.array()),
                                 lambda s: F.coalesce(s["cells"], F.array().cast("array<string>"))))


def _sheet_cells(name: str):
    return F.flatten(F.transform(F.filter(F.coalesce(F.col("sheets"), F.array()),
                                          lambda s: s["name"] == F.lit(name)),
                                 lambda s: F.coalesce(s["cells"], F.array().cast("array<string>"))))


def _has_sheet(name: str):
    return F.exists(F.coalesce(F.col("sheets"), F.array()), lambda s: s["name"] == F.lit(name))


def validate_uploads(file_uploads: DataFrame) -> DataFrame:
    """One verdict per upload: ``ok`` and the first rule broken.

    Rent rolls are checked for extension, two-token name, a readable period
    and the required columns; price books for three four-digit start years,
    the expected book name and the sheet columns.  Each file is judged on its
    own row, so a bad file never stops the others.
    """
    name = F.col("file_name")
    tokens = C.name_tokens(name)
    rr_checks = [
        ("extension", name.endswith(".xlsx")),
        ("name", F.size(tokens) == 2),
        ("period", C.period_from_file_name(name).isNotNull()),
        ("columns", _contains_all(_all_sheet_cells(), C.RENT_ROLL_COLUMNS)),
    ]
    years = F.col("year_inputs")
    pb_checks = [
        ("years", (F.size(F.coalesce(years, F.array().cast("array<string>"))) == 3)
         & F.forall(F.coalesce(years, F.array().cast("array<string>")),
                    lambda y: F.coalesce(y.rlike(r"^[0-9]{4}\z"), F.lit(False)))),
        ("name", F.lower(name) == F.lit(C.PRICE_BOOK_NAME.lower())),
        ("columns", _has_sheet(C.PARKING_SHEET) & _has_sheet(C.STORAGE_SHEET)
         & _contains_all(_sheet_cells(C.PARKING_SHEET), C.PARKING_SHEET_COLUMNS)
         & _contains_all(_sheet_cells(C.STORAGE_SHEET), C.STORAGE_SHEET_COLUMNS)),
    ]

    def first_failure(checks):
        expr = None
        for reason, ok in checks:
            bad = ~F.coalesce(ok, F.lit(False))
            expr = F.when(bad, F.lit(reason)) if expr is None else expr.when(bad, F.lit(reason))
        return expr

    reason = (F.when(F.col("kind") == "rent_roll", first_failure(rr_checks))
              .when(F.col("kind") == "price_book", first_failure(pb_checks))
              .otherwise(F.lit("kind")))
    return (file_uploads
            .select("upload_id", "kind", reason.alias("reason"))
            .select("upload_id", "kind", F.col("reason").isNull().alias("ok"), "reason"))


def valid_uploads(file_uploads: DataFrame, kind: str) -> DataFrame:
    """Manifest rows of one kind that pass :func:`validate_uploads`."""
    verdicts = validate_uploads(file_uploads).filter("ok").select("upload_id")
    return file_uploads.filter(F.col("kind") == kind).join(verdicts, "upload_id", "left_semi")


def report_periods(file_uploads: DataFrame, require_rows: bool = True) -> DataFrame:
    """Valid rent-roll uploads with their report month and which one is current.

    The current upload of a (portfolio, period) is the latest by
    ``uploaded_at``, ties going to the larger ``upload_id``, so a re-upload
    replaces its own portfolio-month only.  With ``require_rows`` an input
    without any valid rent roll raises instead of returning nothing.
    """
    rolls = (valid_uploads(file_uploads, "rent_roll")
             .select("upload_id", "portfolio",
                     C.period_from_file_name(F.col("file_name")).alias("period"),
                     "uploaded_at"))
    if require_rows and rolls.limit(1).count() == 0:
        raise ValueError("no valid rent-roll upload found")
    newest = Window.partitionBy("portfolio", "period").orderBy(F.desc("uploaded_at"), F.desc("upload_id"))
    return rolls.select("upload_id", "portfolio", "period",
                        C.period_label(F.col("period")).alias("label"), "uploaded_at",
                        (F.row_number().over(newest) == 1).alias("is_current"))


def current_uploads(periods: DataFrame) -> DataFrame:
    """The one current upload per portfolio and month."""
    return periods.filter("is_current").select("upload_id", "portfolio", "period")


def latest_uploads(periods: DataFrame) -> DataFrame:
    """The current upload of each portfolio's latest month."""
    latest = periods.groupBy("portfolio").agg(F.max("period").alias("period"))
    return current_uploads(periods).join(latest, ["portfolio", "period"], "left_semi")


def late_uploads(periods: DataFrame, grace_days: int = 45) -> DataFrame:
    """Valid reports that arrived more than ``grace_days`` after their month began."""
    earlier = Window.partitionBy("portfolio", "period").orderBy("uploaded_at", "upload_id")
    due = F.date_add(F.col("period"), grace_days)
    return (periods
            .withColumn("replaced_earlier", F.row_number().over(earlier) > 1)
            .withColumn("days_late", F.datediff(F.to_date("uploaded_at"), due))
            .filter(F.col("days_late") >= 1)
            .select("upload_id", "portfolio", "period", "uploaded_at",
                    F.col("days_late").cast("int").alias("days_late"),
                    "is_current", "replaced_earlier"))


def missing_report_months(file_uploads: DataFrame, periods: DataFrame) -> DataFrame:
    """Calendar months between a portfolio's first and last valid report with no valid report.

    ``had_invalid_upload`` marks gaps for which a rejected rent roll named
    that month, so the gap can be chased back to the failed upload.
    """
    span = periods.groupBy("portfolio").agg(F.min("period").alias("first"), F.max("period").alias("last"))
    months = span.select(
        "portfolio",
        F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("period"))
    reported = periods.select("portfolio", "period").distinct()
    verdicts = validate_uploads(file_uploads)
    invalid = (file_uploads.filter(F.col("kind") == "rent_roll")
               .join(verdicts.filter(~F.col("ok")).select("upload_id"), "upload_id", "left_semi")
               .select("portfolio", C.period_from_file_name(F.col("file_name")).alias("period"))
               .filter(F.col("period").isNotNull())
               .distinct()
               .withColumn("had_invalid_upload", F.lit(True)))
    return (months.join(reported, ["portfolio", "period"], "left_anti")
            .join(invalid, ["portfolio", "period"], "left")
            .select("portfolio", "period",
                    F.coalesce("had_invalid_upload", F.lit(False)).alias("had_invalid_upload")))


def missing_header_columns(file_uploads: DataFrame) -> DataFrame:
    """Required header cells missing per upload and sheet, so a rejected file can be fixed.

    Rent rolls need the six rent-roll columns on every sheet they carry;
    price books need the competitor columns on their two named sheets.  One
    row per (upload, sheet) with at least one missing cell; a required
    sheet that is absent is reported with all of its cells missing.
    """
    required = F.when(F.col("kind") == "rent_roll", F.array(*[F.lit(c) for c in C.RENT_ROLL_COLUMNS]))
    rr = (file_uploads.filter(F.col("kind") == "rent_roll")
          .select("upload_id", "kind", F.explode("sheets").alias("s"))
          .select("upload_id", "kind", F.col("s.name").alias("sheet"),
                  F.array_except(required, F.coalesce(F.col("s.cells"), F.array().cast("array<string>")))
                  .alias("missing")))
    book_needs = {C.PARKING_SHEET: C.PARKING_SHEET_COLUMNS, C.STORAGE_SHEET: C.STORAGE_SHEET_COLUMNS}
    pb = (file_uploads.filter(F.col("kind") == "price_book")
          .select("upload_id", "kind", F.explode(F.array(*[
              F.struct(F.lit(name).alias("sheet"),
                       F.array_except(F.array(*[F.lit(c) for c in cells]), _sheet_cells(name)).alias("missing"))
              for name, cells in book_needs.items()])).alias("x"))
          .select("upload_id", "kind", "x.sheet", "x.missing"))
    return rr.unionByName(pb).filter(F.size("missing") > 0)

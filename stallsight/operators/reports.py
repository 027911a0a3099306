"""Turn printed rent-roll lines into lease rows.

A rent roll is a printed report: a property header line, its unit lines,
perhaps a total, then the next property.  Row order carries the property, so
every line has to learn the nearest header above it.

Scale design: a window over a whole upload would put the largest report (a
shared site can hold a large share of all lines) into one task.  Instead the
lines of an upload are cut into fixed blocks of ``block_rows`` row numbers.
The fill runs as a window per ``(upload_id, block)``, and a small table of
blocks and their headers carries the last header of earlier blocks forward.
The lines cross exactly one hash exchange, on ``(upload_id, block)``, whose
sort serves both the copy removal and the section fill; the table of blocks is
aggregated before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallsight.functions import columns as C

DEFAULT_BLOCK_ROWS = 8192

_KEY_COLUMNS = ("upload_id", "row_no", "code")


def _tagged_lines(rent_roll_rows: DataFrame, current: DataFrame, block_rows: int) -> DataFrame:
    """Lines of current uploads with their kind, header code and block, classified row by row.

    Everything here is row-local, so it runs before any shuffle; columns only
    needed for the header test (tenant, deposit, balance, remarks) are
    dropped here and never shuffled.
    """
    other_cols = [c for c in rent_roll_rows.columns if c not in _KEY_COLUMNS]
    all_null = F.lit(True)
    for c in other_cols:
        all_null = all_null & F.col(c).isNull()
    code = F.col("code")
    is_marker = code.isNull() | code.isin(C.MARKER_CODES)
    line_kind = F.when(is_marker, "marker").when(all_null, "header").otherwise("line")
    reduced = rent_roll_rows.select(
        "upload_id", "row_no", "code", "description", "market_rent", "current_rent", "lease_from", "lease_to",
        line_kind.alias("line_kind"), (F.col("row_no") / F.lit(block_rows)).cast("long").alias("block"),
        F.when(line_kind == "header", C.property_code_of_header(code)).alias("header_code"))
    return reduced.join(current.select("upload_id", "portfolio", "period"), "upload_id")


def report_outline(rent_roll_rows: DataFrame, current: DataFrame,
                   block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Distinct header lines of current uploads, and one row per block for its lines of each other kind.

    Sections and printed properties need no more of the lines than this.  A
    job that wants both stores this small table and passes it to
    :func:`report_lines` and :func:`header_lines`, so that the lines are
    searched for headers only once.
    """
    return (_tagged_lines(rent_roll_rows, current, block_rows)
            .select("upload_id", F.when(F.col("line_kind") == "header", F.col("row_no")).alias("row_no"),
                    "block", "portfolio", "period", "line_kind", "header_code")
            .distinct())


def header_lines(rent_roll_rows: DataFrame, current: DataFrame,
                 block_rows: int = DEFAULT_BLOCK_ROWS, outline: DataFrame | None = None) -> DataFrame:
    """Distinct header lines of current uploads: ``upload_id, row_no, block, portfolio,
    period, header_code``.  A filter before any shuffle keeps this table small.
    ``outline`` is the stored :func:`report_outline` of the same lines, if there is one."""
    tagged = _tagged_lines(rent_roll_rows, current, block_rows) if outline is None else outline
    return (tagged
            .filter(F.col("line_kind") == "header")
            .select("upload_id", "row_no", "block", "portfolio", "period", "header_code")
            .distinct())


def _carried_sections(tagged: DataFrame) -> DataFrame:
    """For each block that has a header somewhere before it, the last one of these.

    One aggregate over the lines gives the blocks and their headers; lines
    that aren't headers share one row per block, so the table stays small.
    """
    marks = tagged.groupBy("upload_id", "block", "header_code").agg(F.max("row_no").alias("row_no"))
    earlier = Window.partitionBy("upload_id").orderBy("block").rangeBetween(Window.unboundedPreceding, -1)
    header = F.when(F.col("header_code").isNotNull(), F.struct("row_no", "header_code"))
    return (marks.select("upload_id", "block", F.max(header).over(earlier)["header_code"].alias("carried_section"))
            .filter(F.col("carried_section").isNotNull()).distinct())


def report_lines(rent_roll_rows: DataFrame, current: DataFrame,
                 block_rows: int = DEFAULT_BLOCK_ROWS, outline: DataFrame | None = None) -> DataFrame:
    """Distinct lines of current uploads, each with its class and section.

    ``current`` holds ``upload_id, portfolio, period`` of the uploads to use,
    ``outline`` the stored :func:`report_outline` of the same lines and
    blocks, if there is one.
    Output columns: ``upload_id, row_no, portfolio, period, code,
    description, market_rent, current_rent, lease_from, lease_to`` (as text),
    ``line_kind`` (``marker``, ``header`` or ``line``), ``header_code`` (the
    property code a header line names) and ``property_code`` (the section a
    non-header line belongs to, null before the first header).
    """
    tagged = _tagged_lines(rent_roll_rows, current, block_rows)
    carry = _carried_sections(tagged if outline is None else outline)
    in_block = (Window.partitionBy("upload_id", "block").orderBy("row_no")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Copies of a line share (upload_id, row_no) and are identical, so after
    # the sort by row_no they sit next to each other: the same window that
    # fills sections also drops them, and no separate aggregate is needed.
    by_row = Window.partitionBy("upload_id", "block").orderBy("row_no")
    lines = (tagged.repartition("upload_id", "block")
             .select("*", F.last("header_code", ignorenulls=True).over(in_block).alias("block_section"),
                     F.lag("row_no").over(by_row).alias("previous_row"))
             .filter(F.col("previous_row").isNull() | (F.col("previous_row") != F.col("row_no"))))
    keep = [c for c in tagged.columns if c != "block"]
    return (lines.join(carry, ["upload_id", "block"], "left")
            .select(*keep, F.when(F.col("line_kind") == "line",
                                  F.coalesce("block_section", "carried_section")).alias("property_code")))


def line_class(lines: DataFrame) -> DataFrame:
    """Adds ``line_class``: marker, header, before_header, excluded, unclassified or unit,
    and ``category`` for unit lines."""
    desc = F.col("description")
    category = C.classify_unit(desc)
    cls = (F.when(F.col("line_kind") != "line", F.col("line_kind"))
           .when(F.col("property_code").isNull(), "before_header")
           .when(C.is_excluded(desc), "excluded")
           .when(category.isNull(), "unclassified")
           .otherwise("unit"))
    return lines.select("*", cls.alias("line_class"), F.when(cls == "unit", category).alias("category"))


LEASE_COLUMNS = ["upload_id", "row_no", "portfolio", "period", "property_code", "unit_code",
                 "category", "market_rent", "current_rent", "lease_from", "lease_to"]


def lease_rows(classified: DataFrame) -> DataFrame:
    """Typed lease rows: one per unit line, dates read by the accepted formats."""
    return (classified.filter(F.col("line_class") == "unit")
            .select("upload_id", "row_no", "portfolio", "period", "property_code",
                    F.col("code").alias("unit_code"), "category",
                    F.col("market_rent").cast("double").alias("market_rent"),
                    F.col("current_rent").cast("double").alias("current_rent"),
                    C.parse_lease_date(F.col("lease_from")).alias("lease_from"),
                    C.parse_lease_date(F.col("lease_to")).alias("lease_to")))


def report_properties(headers: DataFrame) -> DataFrame:
    """Properties each monthly report prints, with the first header row and header count.

    Takes :func:`header_lines` (or any lines with ``line_kind`` and ``header_code``).
    """
    if "line_kind" in headers.columns:
        headers = headers.filter(F.col("line_kind") == "header")
    return (headers
            .groupBy("portfolio", "period", F.col("header_code").alias("property_code"))
            .agg(F.min("row_no").alias("first_row_no"), F.count("*").alias("header_count")))


_CLASSES = ["marker", "header", "before_header", "excluded", "unclassified", "unit"]


def report_line_audit(classified: DataFrame, current: DataFrame) -> DataFrame:
    """Per current upload, how many distinct lines fell in each class; all 0 for a report without lines."""
    aggs = [F.count("*").alias("lines")] + [
        F.count_if(F.col("line_class") == c).alias(c) for c in _CLASSES]
    keys = ["upload_id", "portfolio", "period"]
    counts = classified.groupBy("upload_id").agg(*aggs)
    return current.select(*keys).join(counts, "upload_id", "left").fillna(0, ["lines", *_CLASSES])


def unparseable_lease_dates(classified: DataFrame) -> DataFrame:
    """Unit lines whose lease date text is present but cannot be read."""
    units = classified.filter(F.col("line_class") == "unit")
    stacked = units.select(
        "upload_id", "row_no", "portfolio", "period", "property_code",
        F.explode(F.array(
            F.struct(F.lit("lease_from").alias("column_name"), F.col("lease_from").alias("raw_text")),
            F.struct(F.lit("lease_to").alias("column_name"), F.col("lease_to").alias("raw_text")),
        )).alias("d"))
    return (stacked.select("upload_id", "row_no", "d.column_name", "d.raw_text",
                           "portfolio", "period", "property_code")
            .filter(C.unreadable_date(F.col("raw_text"))))


def unclassified_units(classified: DataFrame) -> DataFrame:
    """Descriptions of section lines that fall outside the categories, per month."""
    return (classified.filter(F.col("line_class").isin("excluded", "unclassified"))
            .groupBy("period", "description",
                     F.when(C.is_excluded(F.col("description")), "excluded")
                     .otherwise("unmatched").alias("reason"))
            .agg(F.count("*").alias("lines")))


def repeated_report_lines(rent_roll_rows: DataFrame) -> DataFrame:
    """Lines delivered more than once, and whether their copies are identical.

    Copies are compared by a 64-bit hash of all their columns, so the lines
    themselves are never shuffled.
    """
    cols = [c for c in rent_roll_rows.columns if c not in ("upload_id", "row_no")]
    # The hash skips nulls, so each column also says whether it is null.
    whole = F.xxhash64(*(x for c in cols for x in (F.col(c).isNull(), F.col(c))))
    return (rent_roll_rows.select("upload_id", "row_no", whole.alias("line"))
            .groupBy("upload_id", "row_no")
            .agg(F.count("*").alias("copies"), (F.min("line") == F.max("line")).alias("identical"))
            .filter(F.col("copies") > 1))

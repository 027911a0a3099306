"""Section assignment, classification and KPI rules on small hand-built reports."""

import datetime as dt

from pyspark.sql import functions as F

from stallsight.operators import kpis as K
from stallsight.operators import leases as L
from stallsight.operators import reports as R
from stallsight.operators import uploads as U
from stallsight.sources.storage import durable
from stallsight.sources.tables import Sources

LINE_SCHEMA = ("upload_id bigint, row_no int, code string, description string, market_rent double, "
               "current_rent double, lease_from string, lease_to string, tenant string, deposit double, "
               "balance double, remarks string")


def _line(uid, row, code, desc=None, market=None, current=None, lf=None, lt=None, tenant=None, remarks=None):
    as_float = (lambda v: None if v is None else float(v))
    return (uid, row, code, desc, as_float(market), as_float(current), lf, lt, tenant, None, None, remarks)


def _report(spark):
    # Made-up report for the test: a stray unit before the first header, a
    # header printed twice, sections A, B, A, markers, a header with a remark
    # (therefore not a header), a bike rack and an unknown description.
    rows = [
        _line(1, 1, "Start Here"),
        _line(1, 2, "X0", "Indoor Stall", 100, 100, "2022-01-01", "2023-12-31"),
        _line(1, 3, "Alder House (p001)"),
        _line(1, 4, "I1", "Indoor Stall", 100, 90, "2023-01-30", "2024-01-29"),
        _line(1, 5, "I2", "EV Charger", 120, 110, "2023-01-29", "2023-05-31"),
        _line(1, 6, "I3", "Indoor Tandem", 120, 0, "2023-03-01", "2023-06-01"),
        _line(1, 7, "Alder House (p001)"),
        _line(1, 8, "I4", "Indoor Storage", 100, 100, "2022-06-01", None),
        _line(1, 9, "B1", "Indoor Bike Rack", 10, 10, "2022-06-01", "2023-06-01"),
        _line(1, 10, "L1", "Storage Locker", 0, 0, None, "2022-12-31"),
        _line(1, 11, "Total", None, 450, 310),
        _line(1, 12, None),
        _line(1, 13, "Birch Court (p002)"),
        _line(1, 14, "U1", "Outdoor Stall", 50, 45, "2023-04-15", "2024-04-14"),
        _line(1, 15, "U2", "Outdoor Stall", 50, 55, "4/16/2023", "4/15/2024"),
        _line(1, 16, "U3", "Outdoor Stall", 60, 0, "unknown", None),
        _line(1, 17, "X1", "Mailbox", 5, 5, "2022-01-01", "2023-12-31"),
        _line(1, 18, "Alder House (p001)"),
        _line(1, 19, "L2", "Storage Cage", 30, 30, "2023-02-28", "2023-02-28"),
        _line(1, 20, "Cedar (p003)", remarks="note"),
        _line(1, 20, "Cedar (p003)", remarks="note"),
    ]
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    current = spark.createDataFrame([(1, "pf", dt.date(2023, 3, 1))], "upload_id bigint, portfolio string, period date")
    return lines, current


def _sections(spark, block_rows):
    lines, current = _report(spark)
    classified = R.line_class(R.report_lines(lines, current, block_rows))
    return {r["row_no"]: (r["line_class"], r["property_code"], r["category"]) for r in classified.collect()}


def test_sections_follow_nearest_header_whatever_the_block_size(spark):
    expected = _sections(spark, 8192)
    for block in (1, 2, 3, 5):
        assert _sections(spark, block) == expected
    assert expected[2][0] == "before_header"
    assert expected[8][1] == "p001" and expected[8][2] == "Indoor Parking"
    assert expected[19][1] == "p001" and expected[19][2] == "Storage"
    assert expected[9][0] == "excluded"
    assert expected[17][0] == "unclassified"
    assert expected[20][0] == "unclassified"
    assert len([r for r in expected if r == 20]) == 1


def test_a_stored_outline_changes_no_line_or_header(spark):
    lines, _ = _report(spark)
    # Made-up copies of every line, a report without headers and one that nothing is known about.
    lines = lines.unionByName(lines).unionByName(spark.createDataFrame([_line(2, 1, "I1", "Indoor Stall", 100, 90), _line(2, 9, None)], LINE_SCHEMA))
    current = spark.createDataFrame([(1, None, dt.date(2023, 3, 1)), (2, "pf", None), (3, "pf", dt.date(2023, 3, 1))],
                                    "upload_id bigint, portfolio string, period date")
    for block in (1, 3, 8192):
        outline = durable(R.report_outline(lines, current, block))
        for read in (R.report_lines, R.header_lines):
            with_outline, without = (sorted(map(str, read(lines, current, block, outline=o).collect())) for o in (outline, None))
            assert with_outline == without and without


def test_worked_example_kpis(spark):
    lines, current = _report(spark)
    leases = R.lease_rows(R.line_class(R.report_lines(lines, current)))
    props = R.report_properties(R.header_lines(lines, current))
    kpis = {(r["property_code"], r["category"]): r for r in K.monthly_kpis(L.lease_flags(leases), props).collect()}
    assert len(kpis) == 6
    i = kpis[("p001", "Indoor Parking")]
    assert (i["total_units"], i["occupied_units"], i["occupancy_pct"], i["new_leases"], i["ending_leases"]) == (4, 3, 75.0, 1, 1)
    assert (i["market_price"], i["current_price"], i["turnover_pct"], i["ending_lease_rate_pct"]) == (100.0, 100.0, 25.0, 2500.0)
    s = kpis[("p001", "Storage")]
    assert (s["total_units"], s["occupied_units"], s["ending_leases"], s["market_price"]) == (2, 0, 2, 30.0)
    o = kpis[("p002", "Outdoor Parking")]
    assert (o["total_units"], o["occupied_units"], o["occupancy_pct"], o["market_price"]) == (3, 2, 66.67, 50.0)
    assert o["ending_lease_rate_pct"] == 1666.67
    empty = kpis[("p002", "Indoor Parking")]
    assert empty["total_units"] == 0 and empty["occupancy_pct"] == 0.0 and empty["current_price"] == 0.0


def test_half_even_rounding(spark):
    from stallsight.functions.columns import pct
    row = spark.range(1).select(pct(F.lit(34), F.lit(64)).alias("p"), pct(F.lit(1), F.lit(0)).alias("z")).first()
    assert row["p"] == 53.12 and row["z"] == 0.0


def test_block_size_does_not_change_real_leases(spark, data_dir):
    src = Sources.load(spark, f"{data_dir}/sf0.001")
    current = U.current_uploads(U.report_periods(src.file_uploads))
    big = R.lease_rows(R.line_class(R.report_lines(src.rent_roll_rows, current)))
    small = R.lease_rows(R.line_class(R.report_lines(src.rent_roll_rows, current, block_rows=16)))
    assert big.count() == small.count()
    assert big.exceptAll(small).count() == 0


def test_kpis_do_not_depend_on_partitioning(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    src = Sources.load(spark, base)
    current = U.current_uploads(U.report_periods(src.file_uploads))

    def kpis(block_rows):
        lines = R.report_lines(src.rent_roll_rows, current, block_rows)
        leases = R.lease_rows(R.line_class(lines))
        props = R.report_properties(R.header_lines(src.rent_roll_rows, current, block_rows))
        out = K.monthly_kpis(L.lease_flags(leases), props)
        return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in out.collect())

    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        small = kpis(7)
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        large = kpis(8192)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert small == large and len(small) > 0


def test_copies_that_differ_only_in_where_a_null_stands(spark):
    # Made-up lines: equal copies, copies with a value in another column, and a line delivered once.
    rows = [("u", 1, "a", None), ("u", 1, "a", None), ("u", 2, "a", None), ("u", 2, None, "a"), ("u", 3, "a", "b")]
    lines = spark.createDataFrame(rows, "upload_id string, row_no long, code string, description string")
    assert sorted(map(tuple, R.repeated_report_lines(lines).collect())) == [("u", 1, 2, True), ("u", 2, 2, False)]


def test_terms_of_a_month_from_their_counts(spark):
    rows = [("Storage", "2024-01", t) for t in (1, 1, 1, 4, 12, 13, None)] + [("Storage", "2024-02", None)]
    flagged = spark.createDataFrame(rows, "category string, period string, term_months int")
    assert [tuple(r) for r in L.lease_term_stats(flagged).collect()] == [("Storage", "2024-01", 6, 32 / 6, 1, 2.5, 13)]


def test_property_left_out_of_the_latest_report(spark):
    # p1 stays, p2 is missing from March, p3 was last printed in January; portfolio b has no February.
    rows = [("a", "p1", m) for m in (1, 2, 3)] + [("a", "p2", 1), ("a", "p2", 2), ("a", "p3", 1), ("b", "p2", 3), ("b", "p4", 1)]
    printed = spark.createDataFrame([(p, c, dt.date(2024, m, 1)) for p, c, m in rows], "portfolio string, property_code string, period date")
    assert [tuple(r) for r in L.properties_missing_from_latest(printed).collect()] == [("a", "p2", dt.date(2024, 2, 1), dt.date(2024, 3, 1))]

"""Physical plans of the core jobs stay on the JVM and never funnel rows into one task."""

import re

import pytest

from stallsight.plans import jobs as J


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_lines_cross_one_exchange_keyed_by_upload_and_block(spark, data_dir):
    plan = _plan(J.ingest_rent_rolls(spark, f"{data_dir}/sf0.001"))
    assert re.search(r"Exchange hashpartitioning\(upload_id#\d+L?, block#\d+L?", plan)


def test_wide_columns_are_dropped_before_any_exchange(spark, data_dir):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = J.ingest_rent_rolls(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    # Only the projection that reads them, and the scan below it, may name these columns.
    for line in plan.splitlines():
        if re.search("Join|RepartitionByExpression|Aggregate|Window|Sort", line):
            assert not re.search("remarks|tenant|deposit|balance", line)


def test_report_lines_are_scanned_twice(spark, data_dir):
    plan = J.ingest_rent_rolls(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation [" in line and "row_no" in line for line in plan.splitlines()) == 2

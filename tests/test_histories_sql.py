"""Jobs that follow leases, prices and uploads over time return the same rows as their reference SQL."""

import pytest

from stallsight.plans import histories as J
from stallsight.plans import histories_sql as S

from compare import assert_same_rows, duckdb_rows

CHECKED = ["lease_histories", "unit_relets", "occupancy_by_days", "price_response", "rent_roll_line_fingerprints", "misfiled_reports"]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_reference_sql(spark, data_dir, dataset, name):
    base = f"{data_dir}/{dataset}"
    found = getattr(J, name)(spark, base)
    assert_same_rows(found.drop("fingerprint"), duckdb_rows(base, getattr(S, name.upper() + "_SQL")))

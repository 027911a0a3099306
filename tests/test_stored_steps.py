"""Jobs go on from what they have stored instead of reading the report lines again."""
from stallsight.operators import repeats
from stallsight.operators import reports as R
from stallsight.plans import histories


def _inputs_of(monkeypatch, module, name):
    """Tables given to a function from now on, as lists of their files."""
    seen, real = [], getattr(module, name)
    monkeypatch.setattr(module, name, lambda df, *more: seen.append(df.inputFiles()) or real(df, *more))
    return seen


def test_let_days_take_printed_properties_from_the_stored_outline(spark, data_dir, monkeypatch):
    seen = _inputs_of(monkeypatch, R, "report_properties")
    histories.occupancy_by_days(spark, f"{data_dir}/sf0.001")
    assert len(seen) == 1 and seen[0] and not any("rent_roll_rows" in f for f in seen[0])


def test_misfiled_reports_compare_short_digests(spark, data_dir, monkeypatch):
    kept, real = [], repeats.durable
    monkeypatch.setattr(repeats, "durable", lambda df: kept.append(real(df)) or kept[-1])
    histories.misfiled_reports(spark, f"{data_dir}/sf0.001")
    assert kept[0].selectExpr("min(length(line))", "max(length(line))").first()[:] == (16, 16)

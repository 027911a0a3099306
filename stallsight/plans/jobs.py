"""End-to-end jobs: each takes ``(spark, base_path)`` and returns a DataFrame.

``base_path`` is the folder holding the raw tables (``file_uploads``,
``rent_roll_rows``, ``parking_rev``, ``storage_rev`` as Parquet).  Every job
reads those tables from the start.  Tables that a job needs several times
(report periods, KPIs) are written to the shared folder while the job is
defined; the rest of the plan is lazy.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallsight.functions import columns as C
from stallsight.operators import competitors as comp
from stallsight.operators import kpis as K
from stallsight.operators import leases as L
from stallsight.operators import model as M
from stallsight.operators import panel as W
from stallsight.operators import pricing as P
from stallsight.operators import reports as R
from stallsight.operators import stats as ST
from stallsight.operators import uploads as U
from stallsight.sources.storage import durable, run_folder
from stallsight.sources.tables import Sources
from stallsight.sources.workbooks import decode_workbooks


class Portfolio:
    """The derived tables of one landing area, built lazily on first use."""

    #: Stored report outline, set by jobs that need both the lines and the printed properties.
    outline: DataFrame | None = None

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.src = Sources.load(spark, base_path)

    @cached_property
    def verdicts(self) -> DataFrame:
        return U.validate_uploads(self.src.file_uploads)

    @cached_property
    def periods(self) -> DataFrame:
        """Report periods, checkpointed: the table has one row per upload and
        feeds every branch that needs the current uploads, so cutting its
        lineage keeps those plans small."""
        periods = durable(U.report_periods(self.src.file_uploads, require_rows=False))
        if periods.isEmpty():
            raise ValueError("no valid rent-roll upload found")
        return periods

    @cached_property
    def current(self) -> DataFrame:
        return U.current_uploads(self.periods)

    @cached_property
    def lines(self) -> DataFrame:
        return R.report_lines(self.src.rent_roll_rows, self.current, outline=self.outline)

    @cached_property
    def classified(self) -> DataFrame:
        return R.line_class(self.lines)

    @cached_property
    def properties(self) -> DataFrame:
        return R.report_properties(R.header_lines(self.src.rent_roll_rows, self.current, outline=self.outline))

    @cached_property
    def leases(self) -> DataFrame:
        return R.lease_rows(self.classified)

    @cached_property
    def flagged(self) -> DataFrame:
        return L.lease_flags(self.leases)

    @cached_property
    def kpis(self) -> DataFrame:
        """All KPI rows, checkpointed: jobs read the table several times (self-joins
        on the previous month, per-category pivots), and the KPI table is far
        smaller than the lines it aggregates."""
        return durable(K.monthly_kpis(self.flagged, self.properties))

    @cached_property
    def latest(self) -> DataFrame:
        """The latest KPI month.  KPI months are exactly the months whose reports
        print a header, so the small header table answers without building KPIs."""
        return durable(K.latest_period(self.properties))

    def kpis_for(self, periods: DataFrame) -> DataFrame:
        """KPIs of the given months only.

        The current uploads are cut to those months before they meet the
        report lines, so only those months' lines are read past the join and
        shuffled.
        """
        current = self.current.join(periods.select("period"), "period", "left_semi")
        leases = R.lease_rows(R.line_class(R.report_lines(self.src.rent_roll_rows, current)))
        props = R.report_properties(R.header_lines(self.src.rent_roll_rows, current))
        return K.monthly_kpis(L.lease_flags(leases), props)

    @cached_property
    def kpis_at_latest(self) -> DataFrame:
        return durable(self.kpis_for(self.latest))

    def kpis_at(self, period=None) -> DataFrame:
        """KPIs of one month, by default the latest."""
        return self.kpis_at_latest if period is None else K.rows_at_period(self.kpis, period)

    @cached_property
    def kpis_recent(self) -> DataFrame:
        """KPIs of the latest month and the calendar month before it."""
        months = self.latest.select("period").unionByName(
            self.latest.select(F.add_months("period", -1).alias("period")))
        return durable(self.kpis_for(months))

    @cached_property
    def comps(self) -> DataFrame:
        s = self.src
        return comp.ingest_price_books(s.file_uploads, s.parking_rev, s.storage_rev)

    def prices(self, lower: float = 1.0, upper: float = 1.1, cap: bool = False,
               factor: float = 1.05, period=None) -> DataFrame:
        bounds = P.bounds_for_rows(self.kpis_at(period), lower, upper)
        if cap:
            bounds = P.competitor_capped_bounds(bounds, self.comps, factor)
        return P.optimize_prices(bounds)


# --- uploads -----------------------------------------------------------------

def validate_uploads(spark: SparkSession, base_path: str) -> DataFrame:
    """Verdict per uploaded file: may it be loaded, and the first rule it breaks."""
    return Portfolio(spark, base_path).verdicts


def report_periods(spark: SparkSession, base_path: str) -> DataFrame:
    """Valid rent-roll uploads by portfolio and month, flagging the current one."""
    return Portfolio(spark, base_path).periods


def late_uploads(spark: SparkSession, base_path: str, grace_days: int = 45) -> DataFrame:
    """Valid monthly reports that arrived after the grace period for their month."""
    return U.late_uploads(Portfolio(spark, base_path).periods, grace_days)


def missing_header_columns(spark: SparkSession, base_path: str) -> DataFrame:
    """Required header cells missing per upload and sheet."""
    return U.missing_header_columns(Sources.load(spark, base_path).file_uploads)


def missing_report_months(spark: SparkSession, base_path: str) -> DataFrame:
    """Months a portfolio never reported validly between its first and last report."""
    p = Portfolio(spark, base_path)
    return U.missing_report_months(p.src.file_uploads, p.periods)


# --- report lines ------------------------------------------------------------

def ingest_rent_rolls(spark: SparkSession, base_path: str) -> DataFrame:
    """Typed, classified lease rows of the current rent-roll uploads."""
    return Portfolio(spark, base_path).leases


def report_properties(spark: SparkSession, base_path: str) -> DataFrame:
    """Properties each monthly report prints, with their first header position."""
    return Portfolio(spark, base_path).properties


def report_line_audit(spark: SparkSession, base_path: str) -> DataFrame:
    """Per current upload, how its lines were used or dropped."""
    p = Portfolio(spark, base_path)
    return R.report_line_audit(p.classified, p.current)


def unparseable_lease_dates(spark: SparkSession, base_path: str) -> DataFrame:
    """Lease lines with present but unreadable date text."""
    return R.unparseable_lease_dates(Portfolio(spark, base_path).classified)


def unclassified_units(spark: SparkSession, base_path: str) -> DataFrame:
    """Descriptions falling outside the three categories and the lines they lose per month."""
    return R.unclassified_units(Portfolio(spark, base_path).classified)


def repeated_report_lines(spark: SparkSession, base_path: str) -> DataFrame:
    """Report lines delivered more than once."""
    return R.repeated_report_lines(Sources.load(spark, base_path).rent_roll_rows)


# --- leases ------------------------------------------------------------------

def lease_flags(spark: SparkSession, base_path: str) -> DataFrame:
    """Lease term, occupancy and move flags of every lease row."""
    return Portfolio(spark, base_path).flagged.select(
        "upload_id", "row_no", "property_code", "category", "period", *L.FLAG_COLUMNS)


def expiring_units(spark: SparkSession, base_path: str) -> DataFrame:
    """Units whose lease ends within three months of their portfolio's latest report."""
    p = Portfolio(spark, base_path)
    lines = R.report_lines(p.src.rent_roll_rows, U.latest_uploads(p.periods))
    return L.expiring_units(R.lease_rows(R.line_class(lines)))


def lease_expiry_schedule(spark: SparkSession, base_path: str) -> DataFrame:
    """Leases expiring in each of the next twelve months, per report month."""
    return L.lease_expiry_schedule(Portfolio(spark, base_path).leases)


def upcoming_move_ins(spark: SparkSession, base_path: str) -> DataFrame:
    """Future, imminent and recent move-ins per property, category and month."""
    return L.upcoming_move_ins(Portfolio(spark, base_path).flagged)


def rent_to_market_gap(spark: SparkSession, base_path: str) -> DataFrame:
    """Charged rent against asking rent of occupied units."""
    return L.rent_to_market_gap(Portfolio(spark, base_path).flagged)


def lease_term_stats(spark: SparkSession, base_path: str) -> DataFrame:
    """Lease length statistics per category and month."""
    return L.lease_term_stats(Portfolio(spark, base_path).flagged)


def new_properties_by_period(spark: SparkSession, base_path: str) -> DataFrame:
    """Each property the first time a portfolio's reports print it."""
    return L.new_properties_by_period(Portfolio(spark, base_path).properties)


def properties_missing_from_latest(spark: SparkSession, base_path: str) -> DataFrame:
    """Properties reported the month before a portfolio's latest report but not in it."""
    return L.properties_missing_from_latest(Portfolio(spark, base_path).properties)


def portfolio_kpi_rollup(spark: SparkSession, base_path: str) -> DataFrame:
    """Unit counts and occupancy per portfolio and for the whole estate."""
    return L.portfolio_kpi_rollup(Portfolio(spark, base_path).flagged)


# --- KPIs --------------------------------------------------------------------

def monthly_kpis(spark: SparkSession, base_path: str) -> DataFrame:
    """Nine KPIs per property, category and report month."""
    return Portfolio(spark, base_path).kpis


def latest_period(spark: SparkSession, base_path: str, order: str = "calendar") -> DataFrame:
    """The report month the model and pricing work on."""
    return K.latest_period(Portfolio(spark, base_path).kpis, order)


def previous_month_prices(spark: SparkSession, base_path: str) -> DataFrame:
    """Every KPI row with the exact previous month's current price."""
    return K.previous_month_prices(Portfolio(spark, base_path).kpis)


def occupancy_moving_average(spark: SparkSession, base_path: str) -> DataFrame:
    """Three-month trailing occupancy per property and category."""
    return K.occupancy_moving_average(Portfolio(spark, base_path).kpis)


def kpi_month_over_month(spark: SparkSession, base_path: str) -> DataFrame:
    """Month-over-month change of occupancy and unit counts."""
    return K.kpi_month_over_month(Portfolio(spark, base_path).kpis)


def vacancy_streaks(spark: SparkSession, base_path: str) -> DataFrame:
    """Runs of consecutive months with units but none occupied."""
    return K.vacancy_streaks(Portfolio(spark, base_path).kpis)


# --- competitors -------------------------------------------------------------

def ingest_price_books(spark: SparkSession, base_path: str) -> DataFrame:
    """Competitor price per property, category and year from valid books."""
    return Portfolio(spark, base_path).comps


def duplicate_competitor_rows(spark: SparkSession, base_path: str) -> DataFrame:
    """Price-book rows whose property repeats within one sheet of one book."""
    s = Sources.load(spark, base_path)
    return comp.duplicate_competitor_rows(s.file_uploads, s.parking_rev, s.storage_rev)


def competitor_price_history(spark: SparkSession, base_path: str) -> DataFrame:
    """Year-over-year change of competitor prices."""
    return comp.competitor_price_history(Portfolio(spark, base_path).comps)


def kpis_with_competitor_prices(spark: SparkSession, base_path: str) -> DataFrame:
    """KPI rows with the competitor price of their property, category and year."""
    p = Portfolio(spark, base_path)
    return comp.attach_competitor_prices(p.kpis, p.comps)


def missing_competitor_prices(spark: SparkSession, base_path: str) -> DataFrame:
    """Latest-month properties and categories without a usable competitor quote."""
    p = Portfolio(spark, base_path)
    return comp.missing_competitor_prices(p.kpis_at_latest, p.comps)


def storage_revenue_per_unit(spark: SparkSession, base_path: str) -> DataFrame:
    """Storage revenue per occupied locker for each monthly group of the sheet."""
    s = Sources.load(spark, base_path)
    return comp.storage_revenue_per_unit(s.file_uploads, s.storage_rev)


def storage_capacity_utilisation(spark: SparkSession, base_path: str) -> DataFrame:
    """Locker utilisation per storage sheet row."""
    s = Sources.load(spark, base_path)
    return comp.storage_capacity_utilisation(s.file_uploads, s.storage_rev)


def storage_competitor_average(spark: SparkSession, base_path: str) -> DataFrame:
    """Mean of the plain-number competitor storage quotes per site and year."""
    s = Sources.load(spark, base_path)
    return comp.storage_competitor_average(s.file_uploads, s.storage_rev).drop("own_charge")


def storage_competitor_gap(spark: SparkSession, base_path: str) -> DataFrame:
    """Own storage charge against the competitor average of the same year."""
    s = Sources.load(spark, base_path)
    return comp.storage_competitor_gap(comp.storage_competitor_average(s.file_uploads, s.storage_rev))


def storage_occupancy_reconciliation(spark: SparkSession, base_path: str) -> DataFrame:
    """Price-book locker occupancy against rent-roll occupancy for the latest month."""
    p = Portfolio(spark, base_path)
    storage = p.kpis_at_latest.filter(F.col("category") == C.STORAGE)
    return comp.storage_occupancy_reconciliation(p.src.file_uploads, p.src.storage_rev, storage)


# --- workbooks ---------------------------------------------------------------

def workbook_cells(spark: SparkSession, base_path: str) -> DataFrame:
    """Sheet cells of every landed workbook with file, sheet and row position."""
    files = spark.read.parquet(f"{base_path}/workbook_files.parquet")
    return decode_workbooks(files.select(F.concat_ws("/", "portfolio", "file_id", "file_name").alias("path"), "content"))


# --- pricing -----------------------------------------------------------------

def price_bounds(spark: SparkSession, base_path: str, lower_factor: float = 1.0,
                 upper_factor: float = 1.1, period=None) -> DataFrame:
    """Allowed price range per property and category at ``period``, by default the latest month."""
    return P.bounds_for_rows(Portfolio(spark, base_path).kpis_at(period), lower_factor, upper_factor)


def competitor_capped_bounds(spark: SparkSession, base_path: str, lower_factor: float = 1.0,
                             upper_factor: float = 1.1, factor: float = 1.05, period=None) -> DataFrame:
    """Price ranges capped at a margin over the competitor price."""
    p = Portfolio(spark, base_path)
    bounds = P.bounds_for_rows(p.kpis_at(period), lower_factor, upper_factor)
    return P.competitor_capped_bounds(bounds, p.comps, factor)


def optimal_prices(spark: SparkSession, base_path: str, cap: bool = False, lower_factor: float = 1.0,
                   upper_factor: float = 1.1, period=None) -> DataFrame:
    """Revenue-maximising price and status per property and category."""
    prices = Portfolio(spark, base_path).prices(lower_factor, upper_factor, cap, period=period)
    return prices.select("property_code", "category", "period", "weight", "price", "status")


def pricing_objective(spark: SparkSession, base_path: str, cap: bool = False, lower_factor: float = 1.0,
                      upper_factor: float = 1.1, period=None) -> DataFrame:
    """Occupancy-weighted sum of chosen prices per category."""
    return P.pricing_objective(Portfolio(spark, base_path).prices(lower_factor, upper_factor, cap, period=period))


def revenue_impact(spark: SparkSession, base_path: str, base_period=None, cap: bool = False,
                   lower_factor: float = 1.0, upper_factor: float = 1.1, period=None) -> DataFrame:
    """Monthly revenue per category at current and at recommended prices.

    Prices are for ``period``, by default the latest month, and are compared
    with the rents of ``base_period``, by default the same month.
    """
    p = Portfolio(spark, base_path)
    base = p.kpis_at(period if base_period is None else base_period)
    return P.revenue_impact(p.prices(lower_factor, upper_factor, cap, period=period), base)


def price_recommendations(spark: SparkSession, base_path: str) -> DataFrame:
    """Next price per property and category for the latest month against last month's price."""
    p = Portfolio(spark, base_path)
    recent = p.kpis_recent
    prices = P.optimize_prices(P.bounds_for_rows(K.rows_at_period(recent, p.latest)))
    return P.price_comparison(prices, recent)


def price_recommendation_history(spark: SparkSession, base_path: str) -> DataFrame:
    """The pricing rule replayed for every report month."""
    p = Portfolio(spark, base_path)
    prices = P.optimize_prices(P.bounds_for_rows(p.kpis))
    return P.price_comparison(prices, p.kpis)


def price_limit_scenarios(spark: SparkSession, base_path: str, scenarios=P.DEFAULT_SCENARIOS) -> DataFrame:
    """Pricing outcomes under several lower and upper limit pairs."""
    p = Portfolio(spark, base_path)
    return P.price_limit_scenarios(p.kpis_at_latest, scenarios)


def price_position_vs_competitors(spark: SparkSession, base_path: str) -> DataFrame:
    """Charged price against the competitor price of the same year."""
    p = Portfolio(spark, base_path)
    return P.price_position(comp.attach_competitor_prices(p.kpis, p.comps))


# --- statistics --------------------------------------------------------------

def kpi_column_profile(spark: SparkSession, base_path: str) -> DataFrame:
    """Type and non-null count of every KPI column."""
    return ST.column_profile(Portfolio(spark, base_path).kpis)


def kpi_summary_stats(spark: SparkSession, base_path: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of each KPI per category and month."""
    return ST.summary_stats(Portfolio(spark, base_path).kpis)


def kpi_correlations(spark: SparkSession, base_path: str) -> DataFrame:
    """Pearson correlation of every KPI pair per category."""
    return ST.correlation_matrix(Portfolio(spark, base_path).kpis)


def occupancy_histogram(spark: SparkSession, base_path: str, bins: int = 10) -> DataFrame:
    """Ten equal-width occupancy bins per category and month."""
    return ST.histogram(Portfolio(spark, base_path).kpis, ["category", "period"], "occupancy_pct", bins)


def occupancy_density(spark: SparkSession, base_path: str, points: int = 200) -> DataFrame:
    """Kernel density curve of occupancy per category and month."""
    return ST.density_curve(Portfolio(spark, base_path).kpis, ["category", "period"],
                                    "occupancy_pct", points)


def approx_occupancy_quantiles(spark: SparkSession, base_path: str) -> DataFrame:
    """Approximate occupancy quantiles per category and month."""
    return ST.approx_quantiles(Portfolio(spark, base_path).kpis, ["category", "period"], "occupancy_pct")


def approx_distinct_units(spark: SparkSession, base_path: str) -> DataFrame:
    """Estimated distinct units per category and year."""
    leases = Portfolio(spark, base_path).leases
    return (ST.approx_distinct(leases, ["category", F.year("period").alias("year")],
                               F.struct("property_code", "unit_code"))
            .select("category", F.col("year").cast("int").alias("year"),
                    F.col("distinct_units").cast("long").alias("distinct_units")))


def market_rent_percentiles(spark: SparkSession, base_path: str) -> DataFrame:
    """Median and 90th percentile asking rent per category and month."""
    leases = Portfolio(spark, base_path).leases
    rents = leases.filter(F.col("market_rent").isNotNull() & (F.col("market_rent") != 0))
    q = ST.exact_quantiles(rents, ["category", "period"], "market_rent", {"p50": 0.5, "p90": 0.9})
    return q.select("category", "period", F.col("n").cast("long").alias("units"), "p50", "p90")


# --- panels ------------------------------------------------------------------

def wide_kpi_panel(spark: SparkSession, base_path: str, category: str = C.INDOOR) -> DataFrame:
    """One category's KPI panel: a row per property, competitor years, nine columns per month."""
    p = Portfolio(spark, base_path)
    return W.wide_panel(p.kpis, p.comps, category)


def kpi_panel_unpivot(spark: SparkSession, base_path: str) -> DataFrame:
    """Long KPI rows read back from each category's wide panel."""
    p = Portfolio(spark, base_path)
    kpis = durable(p.kpis)
    parts = [W.from_wide_panel(W.wide_panel(kpis, None, c)) for c in C.CATEGORIES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# --- occupancy model ---------------------------------------------------------

def _per_category(spark: SparkSession, work: Callable) -> dict:
    """``work(category)`` of every category, run at the same time.

    Building and training a model takes many short steps; while one category
    plans its next step or waits for its last tasks, the others use the cores.
    """
    with ThreadPoolExecutor(len(C.CATEGORIES)) as pool:
        return dict(zip(C.CATEGORIES, pool.map(inheritable_thread_target(spark)(work), C.CATEGORIES), strict=True))


def _kpis_and_comps(p: Portfolio) -> tuple[DataFrame, DataFrame]:
    """KPIs and competitor prices, stored at the same time, since the small price books leave most cores free."""
    with ThreadPoolExecutor(1) as pool:
        comps = pool.submit(inheritable_thread_target(p.spark)(lambda: durable(p.comps)))
        return p.kpis, comps.result()


class OccupancyModels:
    """Per-category features, split, forest, importances and refit for one target month.

    ``forest`` replaces settings of the regression forest, such as ``{"maxMemoryInMB": 256}`` on large executors.
    """

    def __init__(self, portfolio: Portfolio, period=None, history_only: bool = False, forest: dict | None = None):
        self.p = portfolio
        self.period = date.fromisoformat(str(period)) if period else self.p.latest.first()["period"]
        self.history_only = history_only
        self.forest = forest or {}

    @cached_property
    def comps(self) -> DataFrame:
        return durable(self.p.comps)

    @cached_property
    def features(self) -> dict:
        self.p.kpis, self.comps  # stored once, before the categories share them
        return _per_category(self.p.spark, self.features_of)

    def features_of(self, category: str) -> M.FeatureSet:
        fs = M.build_features(self.p.kpis, self.comps, category, self.period, self.history_only)
        fs.rows = durable(fs.rows)
        return fs

    @cached_property
    def split(self) -> DataFrame:
        props = None
        for c, fs in self.features.items():
            part = fs.rows.select(F.lit(c).alias("category"), "property_code")
            props = part if props is None else props.unionByName(part)
        return durable(M.split_train_test(props))

    def train_test(self, category):
        fs = self.features[category]
        flags = self.split.filter(F.col("category") == category).select("property_code", "is_test")
        rows = fs.rows.join(flags, "property_code")
        return rows.filter(~F.col("is_test")), rows.filter(F.col("is_test"))

    @cached_property
    def fitted(self) -> dict:
        train = {c: self.train_test(c)[0] for c in C.CATEGORIES}
        names = {c: fs.names for c, fs in self.features.items()}
        return _per_category(self.p.spark, lambda c: M.fit_vector_forest(train[c], names[c], names[c], **self.forest))

    @cached_property
    def ranking(self) -> DataFrame:
        parts = [M.importances(self.p.spark, self.fitted[c], self.features[c].names, c) for c in C.CATEGORIES]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return durable(out)

    def selected(self, threshold: float = 0.01) -> DataFrame:
        return M.select_features(self.ranking, threshold)

    @cached_property
    def refitted(self) -> dict:
        chosen = {c: [] for c in C.CATEGORIES}
        for r in self.selected().orderBy("rank").collect():
            chosen[r["category"]].append(r["feature"])
        train = {c: self.train_test(c)[0] for c in C.CATEGORIES}
        return _per_category(self.p.spark, lambda c: (
            chosen[c], M.fit_vector_forest(train[c], self.features[c].names, chosen[c], **self.forest)))

    def test_predictions(self) -> DataFrame:
        models = self.refitted

        def predict(c: str) -> DataFrame:
            _, test = self.train_test(c)
            return models[c][1].transform(test).select(
                F.lit(c).alias("category"), "property_code",
                F.col("label").alias("actual"), F.col("prediction").alias("predicted"))

        parts = [*_per_category(self.p.spark, predict).values()]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out


def occupancy_features(spark: SparkSession, base_path: str, history_only: bool = False, category: str | None = None, period=None) -> DataFrame:
    """Label and feature values per property for one category, by default each, at ``period``, by default the latest month."""
    models = OccupancyModels(Portfolio(spark, base_path), period, history_only)
    parts = [M.features_long(models.features_of(c)) for c in ([category] if category else C.CATEGORIES)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def train_test_split(spark: SparkSession, base_path: str) -> DataFrame:
    """Seeded, repeatable split of each category's properties."""
    return OccupancyModels(Portfolio(spark, base_path)).split


def occupancy_model_fit(spark: SparkSession, base_path: str, forest: dict | None = None) -> DataFrame:
    """Fit the occupancy forest per category, with the given settings of the forest, and report its shape."""
    models = OccupancyModels(Portfolio(spark, base_path), forest=forest)
    rows = []
    for c, model in models.fitted.items():
        forest = model.stages[-1]
        train, test = models.train_test(c)
        rows.append((c, len(models.features[c].names), forest.getNumTrees, int(forest.totalNumNodes),
                     train.count(), test.count()))
    return spark.createDataFrame(rows, "category string, features int, trees int, total_nodes int, "
                                       "train_rows bigint, test_rows bigint")


def feature_importance_ranking(spark: SparkSession, base_path: str) -> DataFrame:
    """Features ranked by forest importance per category."""
    return OccupancyModels(Portfolio(spark, base_path)).ranking


def selected_features(spark: SparkSession, base_path: str, threshold: float = 0.01) -> DataFrame:
    """Features whose importance exceeds the threshold, kept for the refit."""
    return OccupancyModels(Portfolio(spark, base_path)).selected(threshold)


def occupancy_test_predictions(spark: SparkSession, base_path: str) -> DataFrame:
    """Refit forest's predictions for the held-out test properties."""
    return OccupancyModels(Portfolio(spark, base_path)).test_predictions()


def score_occupancy_batch(spark: SparkSession, base_path: str, model_dir: str | None = None, period=None,
                          forest: dict | None = None) -> DataFrame:
    """Store each category's refit model, load it back and score every property of ``period``, by default the latest month."""
    models = OccupancyModels(Portfolio(spark, base_path), period, forest=forest)
    model_dir = model_dir or run_folder(spark, "models")
    refitted = models.refitted

    def store_and_score(c: str) -> DataFrame:
        path = f"{model_dir}/{c.replace(' ', '_').lower()}"
        refitted[c][1].write().overwrite().save(path)
        return PipelineModel.load(path).transform(models.features[c].rows).select(
            F.lit(c).alias("category"), "property_code", F.lit(models.period).alias("period"),
            F.col("prediction").alias("predicted"))

    parts = [*_per_category(spark, store_and_score).values()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _stand_in_scores(p: Portfolio, period=None) -> DataFrame:
    """Last month's occupancy as the prediction of this month's, at ``period``, by default the latest month."""
    target = p.latest.select("period") if period is None else p.spark.range(1).select(F.to_date(F.lit(str(period))).alias("period"))
    recent = p.kpis_recent if period is None else durable(p.kpis_for(target.union(target.select(F.add_months("period", -1)))))
    now = (K.rows_at_period(recent, target)
           .select("property_code", "category", "period", F.col("occupancy_pct").alias("actual")))
    prev = recent.select("property_code", "category", F.add_months("period", 1).alias("period"),
                         F.col("occupancy_pct").alias("predicted"))
    return now.join(prev, ["property_code", "category", "period"]).drop("period")


def prediction_residuals(spark: SparkSession, base_path: str, period=None) -> DataFrame:
    """Actual, predicted and residual occupancy at ``period``, by default the latest month, with per-category ranges."""
    res = M.residuals(_stand_in_scores(Portfolio(spark, base_path), period))
    return res.select("category", "property_code", "actual", "predicted", "residual", "actual_min",
                              "actual_max", "predicted_min", "predicted_max")


def model_rmse(spark: SparkSession, base_path: str) -> DataFrame:
    """Root mean squared error of occupancy predictions per category."""
    return M.rmse(M.residuals(_stand_in_scores(Portfolio(spark, base_path))))


def bootstrap_prediction_band(spark: SparkSession, base_path: str, replicates: int = 1000) -> DataFrame:
    """Seeded bootstrap 95% prediction band per category."""
    res = M.residuals(_stand_in_scores(Portfolio(spark, base_path)))
    return M.bootstrap_band(res, replicates)


def occupancy_forecast_next_month(spark: SparkSession, base_path: str) -> DataFrame:
    """Next month's occupancy per property forecast from earlier months and competitor prices alone."""
    p = Portfolio(spark, base_path)
    kpis, comps = _kpis_and_comps(p)
    bounds = kpis.agg(F.min("period").alias("lo"), F.max("period").alias("hi")).first()
    target = bounds["hi"]
    lags = max(1, (target.year - bounds["lo"].year) * 12 + target.month - bounds["lo"].month)

    def forecast(c: str) -> DataFrame:
        at_p = kpis.filter((F.col("category") == c) & (F.col("period") == F.lit(target)))
        train = M.build_lag_features(kpis, c, target, lags,
                                     at_p.select("property_code", F.col("occupancy_pct").alias("label")), comps)
        model = M.fit_vector_forest(durable(train.rows), train.names, train.names)
        nxt = F.add_months(F.lit(target), 1)
        apply = M.build_lag_features(kpis, c, F.add_months(F.lit(target), 1), lags,
                                     at_p.select("property_code"), comps)
        return model.transform(apply.rows).select(
            F.lit(c).alias("category"), "property_code", nxt.alias("target_period"),
            F.col("prediction").alias("predicted"))

    parts = [*_per_category(spark, forecast).values()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

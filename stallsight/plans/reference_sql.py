"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is a self-contained query over the raw tables registered as
views named ``file_uploads``, ``rent_roll_rows``, ``parking_rev`` and
``storage_rev``.  The tests run them next to the Spark jobs and compare the
rows.  They are written independently of the Spark plans (for instance the
section of a line is found as the greatest header row at or above it over
the whole upload, and the modal rent by ranking counts), so a shared
mistake is unlikely.
"""

from __future__ import annotations

_MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"

# Manifest with file-name tokens and the month they name.
_NAMED = f"""
named AS (
  SELECT *,
    CASE WHEN len(tokens) = 2 AND regexp_full_match(tokens[1], '[0-9]{{4}}')
              AND list_position({_MONTHS}, lower(substr(tokens[2], 1, 3))) > 0
         THEN make_date(CAST(tokens[1] AS INTEGER),
                        list_position({_MONTHS}, lower(substr(tokens[2], 1, 3))), 1) END AS named_period
  FROM (
    SELECT *,
      CASE WHEN stem = '' THEN CAST([] AS VARCHAR[]) ELSE regexp_split_to_array(stem, '\\s+') END AS tokens
    FROM (SELECT *, regexp_replace(regexp_replace(file_name, '\\.[A-Za-z0-9]+$', ''), '^\\s+|\\s+$', '', 'g') AS stem
          FROM file_uploads)
  )
)"""

_VERDICTS = _NAMED + """,
verdicts AS (
  SELECT upload_id, kind, reason IS NULL AS ok, reason FROM (
    SELECT upload_id, kind,
      CASE WHEN kind = 'rent_roll' THEN
        CASE WHEN NOT suffix(file_name, '.xlsx') THEN 'extension'
             WHEN len(tokens) <> 2 THEN 'name'
             WHEN named_period IS NULL THEN 'period'
             WHEN NOT list_has_all(flatten(list_transform(coalesce(sheets, []), lambda s: coalesce(s.cells, CAST([] AS VARCHAR[])))),
                                   ['Code', 'Description', 'Market Rent', 'Current Rent', 'Lease From', 'Lease To'])
               THEN 'columns' END
      WHEN kind = 'price_book' THEN
        CASE WHEN year_inputs IS NULL OR len(year_inputs) <> 3
                  OR NOT list_bool_and(list_transform(year_inputs, lambda y: coalesce(regexp_full_match(y, '[0-9]{4}'), false)))
               THEN 'years'
             WHEN lower(file_name) <> 'parking storage rev final v1.xlsx' THEN 'name'
             WHEN len(list_filter(coalesce(sheets, []), lambda s: s.name = 'Parking Rev')) = 0
                  OR len(list_filter(coalesce(sheets, []), lambda s: s.name = 'Storage Rev')) = 0
                  OR NOT list_has_all(flatten(list_transform(list_filter(sheets, lambda s: s.name = 'Parking Rev'),
                                                             lambda s: coalesce(s.cells, CAST([] AS VARCHAR[])))),
                                      ['Average Garage', 'Average Surface'])
                  OR NOT list_has_all(flatten(list_transform(list_filter(sheets, lambda s: s.name = 'Storage Rev'),
                                                             lambda s: coalesce(s.cells, CAST([] AS VARCHAR[])))),
                                      ['Average Charge'])
               THEN 'columns' END
      ELSE 'kind' END AS reason
    FROM named
  )
)"""

_PERIODS = _VERDICTS + """,
periods AS (
  SELECT n.upload_id, n.portfolio, n.named_period AS period, strftime(n.named_period, '%Y%b') AS label,
         n.uploaded_at,
         row_number() OVER (PARTITION BY n.portfolio, n.named_period
                            ORDER BY n.uploaded_at DESC, n.upload_id DESC) = 1 AS is_current
  FROM named n JOIN verdicts v USING (upload_id)
  WHERE n.kind = 'rent_roll' AND v.ok
)"""

_LINES = _PERIODS + """,
cur AS (SELECT upload_id, portfolio, period FROM periods WHERE is_current),
raw_lines AS (SELECT DISTINCT ON (upload_id, row_no) * FROM rent_roll_rows),
kinds AS (
  SELECT r.*, c.portfolio, c.period,
    CASE WHEN r.code IS NULL OR r.code IN ('Total', 'Total for', 'Start Here', 'Start') THEN 'marker'
         WHEN r.description IS NULL AND r.tenant IS NULL AND r.market_rent IS NULL AND r.current_rent IS NULL
              AND r.deposit IS NULL AND r.lease_from IS NULL AND r.lease_to IS NULL AND r.balance IS NULL
              AND r.remarks IS NULL THEN 'header'
         ELSE 'line' END AS line_kind
  FROM raw_lines r JOIN cur c USING (upload_id)
),
headed AS (
  SELECT *,
    CASE WHEN line_kind = 'header' THEN
      CASE WHEN regexp_matches(code, '\\([^)]*\\)') THEN regexp_extract(code, '\\(([^)]*)\\)', 1) ELSE code END
    END AS header_code,
    max(CASE WHEN line_kind = 'header' THEN row_no END)
      OVER (PARTITION BY upload_id ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS header_row
  FROM kinds
),
sectioned AS (
  SELECT l.*, CASE WHEN l.line_kind = 'line' THEN h.header_code END AS property_code
  FROM headed l LEFT JOIN headed h ON h.upload_id = l.upload_id AND h.row_no = l.header_row
),
classified AS (
  SELECT *,
    CASE WHEN line_kind <> 'line' THEN line_kind
         WHEN property_code IS NULL THEN 'before_header'
         WHEN coalesce(contains(description, 'Bike'), false) THEN 'excluded'
         WHEN cat IS NULL THEN 'unclassified'
         ELSE 'unit' END AS line_class
  FROM (SELECT *,
          CASE WHEN contains(description, 'Indoor') OR contains(description, 'EV') THEN 'Indoor Parking'
               WHEN contains(description, 'Outdoor') THEN 'Outdoor Parking'
               WHEN contains(description, 'Storage') THEN 'Storage' END AS cat
        FROM sectioned)
)"""


def _date(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( 00:00:00)?') "
            f"THEN CAST(try_strptime(substr({col}, 1, 10), '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({col}, '%m/%d/%Y') AS DATE) END")


_LEASES = _LINES + f""",
leases AS (
  SELECT upload_id, row_no, portfolio, period, property_code, code AS unit_code, cat AS category,
         CAST(market_rent AS DOUBLE) AS market_rent, CAST(current_rent AS DOUBLE) AS current_rent,
         {_date('lease_from')} AS lease_from, {_date('lease_to')} AS lease_to
  FROM classified WHERE line_class = 'unit'
),
flagged AS (
  SELECT *,
    CASE WHEN term_months IS NOT NULL AND term_months <> 0 THEN 1 ELSE 0 END AS occupied,
    CASE WHEN d < 0 THEN 1 ELSE 0 END AS future_move_in,
    CASE WHEN d BETWEEN -45 AND -1 THEN 1 ELSE 0 END AS imminent_move_in,
    CASE WHEN d BETWEEN 1 AND 30 THEN 1 ELSE 0 END AS recent_move_in,
    CASE WHEN e <= 91 THEN 1 ELSE 0 END AS moving_out
  FROM (SELECT *, datediff('day', lease_from, period) AS d, datediff('day', period, lease_to) AS e,
               datediff('day', lease_from, lease_to) / 30.4 AS term_months
        FROM leases)
),
properties AS (
  SELECT portfolio, period, header_code AS property_code, min(row_no) AS first_row_no,
         CAST(count(*) AS BIGINT) AS header_count
  FROM classified WHERE line_kind = 'header' GROUP BY ALL
)"""


def _pct(a: str, b: str) -> str:
    return f"coalesce(round_even(CAST({a} AS DOUBLE) / nullif(CAST({b} AS DOUBLE), 0) * 100, 2), 0.0)"


_KPIS = _LEASES + f""",
rent_rank AS (
  SELECT property_code, category, period, market_rent,
         row_number() OVER (PARTITION BY property_code, category, period ORDER BY count(*) DESC, market_rent) AS rk
  FROM flagged WHERE market_rent IS NOT NULL AND market_rent <> 0
  GROUP BY property_code, category, period, market_rent
),
agg AS (
  SELECT property_code, category, period,
         CAST(count(*) AS BIGINT) AS total_units, CAST(sum(occupied) AS BIGINT) AS occupied_units,
         CAST(sum(recent_move_in) AS BIGINT) AS new_leases, CAST(sum(moving_out) AS BIGINT) AS ending_leases,
         avg(nullif(current_rent, 0)) AS current_price
  FROM flagged GROUP BY ALL
),
grid AS (
  SELECT DISTINCT p.property_code, c.category, p.period
  FROM properties p CROSS JOIN (VALUES ('Indoor Parking'), ('Outdoor Parking'), ('Storage')) c(category)
),
kpis AS (
  SELECT g.property_code, g.category, g.period,
    coalesce(a.total_units, 0) AS total_units, coalesce(a.occupied_units, 0) AS occupied_units,
    {_pct('coalesce(a.occupied_units, 0)', 'coalesce(a.total_units, 0)')} AS occupancy_pct,
    coalesce(a.new_leases, 0) AS new_leases, coalesce(a.ending_leases, 0) AS ending_leases,
    coalesce(r.market_rent, 0.0) AS market_price, (coalesce(a.current_price, 0.0)) AS current_price,
    {_pct('coalesce(a.ending_leases, 0)', 'coalesce(a.total_units, 0)')} AS turnover_pct,
    {_pct('coalesce(r.market_rent, 0.0)', 'coalesce(a.total_units, 0)')} AS ending_lease_rate_pct
  FROM grid g
  LEFT JOIN agg a USING (property_code, category, period)
  LEFT JOIN rent_rank r ON r.property_code = g.property_code AND r.category = g.category
                        AND r.period = g.period AND r.rk = 1
),
latest AS (SELECT max(period) AS period FROM kpis),
prev_prices AS (
  SELECT k.property_code, k.category, k.period, k.current_price,
         CAST(k.period - INTERVAL 1 MONTH AS DATE) AS previous_period, p.current_price AS previous_price
  FROM kpis k LEFT JOIN kpis p ON p.property_code = k.property_code AND p.category = k.category
                              AND p.period = CAST(k.period - INTERVAL 1 MONTH AS DATE)
),
bounds AS (
  SELECT property_code, category, period, market_price, occupancy_pct AS weight,
         greatest(0.0, 1.0 * market_price) AS lower, 1.1 * market_price AS upper
  FROM kpis WHERE period = (SELECT period FROM latest)
),
prices AS (
  SELECT *,
    CASE WHEN lower > upper THEN NULL WHEN weight > 0 THEN upper ELSE lower END AS price,
    CASE WHEN lower > upper THEN 'infeasible' WHEN weight > 0 THEN 'optimal' ELSE 'indifferent' END AS status
  FROM bounds
)"""

_COMPS = _VERDICTS + """,
books AS (
  SELECT n.upload_id, n.uploaded_at, CAST(n.year_inputs[1] AS INTEGER) AS y0,
         CAST(n.year_inputs[2] AS INTEGER) AS y1, CAST(n.year_inputs[3] AS INTEGER) AS y2
  FROM named n JOIN verdicts v USING (upload_id) WHERE n.kind = 'price_book' AND v.ok
),
park AS (
  SELECT p.*, b.uploaded_at, b.y0, b.y1, count(*) OVER (PARTITION BY p.upload_id, p.property_code) AS copies
  FROM parking_rev p JOIN books b USING (upload_id) WHERE p.property_code IS NOT NULL
),
stor AS (
  SELECT s.*, b.uploaded_at, b.y2, count(*) OVER (PARTITION BY s.upload_id, s.property_code) AS copies
  FROM storage_rev s JOIN books b USING (upload_id) WHERE s.property_code IS NOT NULL
),
stor_years AS (
  SELECT upload_id, row_no, property_code, uploaded_at, copies, y2 + k - 1 AS year, q, own
  FROM (
    SELECT *, generate_subscripts(yearly, 1) AS k FROM stor
  ), LATERAL (
    SELECT list_filter([
      CASE WHEN regexp_full_match(regexp_replace(yearly[k].comp_1, '^\\s+|\\s+$', '', 'g'), '[0-9]+(\\.[0-9]+)?') THEN CAST(regexp_replace(yearly[k].comp_1, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END,
      CASE WHEN regexp_full_match(regexp_replace(yearly[k].comp_2, '^\\s+|\\s+$', '', 'g'), '[0-9]+(\\.[0-9]+)?') THEN CAST(regexp_replace(yearly[k].comp_2, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END,
      CASE WHEN regexp_full_match(regexp_replace(yearly[k].comp_3, '^\\s+|\\s+$', '', 'g'), '[0-9]+(\\.[0-9]+)?') THEN CAST(regexp_replace(yearly[k].comp_3, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END,
      CASE WHEN regexp_full_match(regexp_replace(yearly[k].comp_4, '^\\s+|\\s+$', '', 'g'), '[0-9]+(\\.[0-9]+)?') THEN CAST(regexp_replace(yearly[k].comp_4, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END
    ], lambda x: x IS NOT NULL) AS q,
    CASE WHEN regexp_full_match(regexp_replace(yearly[k].current_charge, '^\\s+|\\s+$', '', 'g'), '[0-9]+(\\.[0-9]+)?') THEN CAST(regexp_replace(yearly[k].current_charge, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS own
  )
),
comp_rows AS (
  SELECT property_code, 'Indoor Parking' AS category, y0 + k - 1 AS year, average_garage[k] AS comp_price,
         upload_id, uploaded_at
  FROM (SELECT *, generate_subscripts(average_garage, 1) AS k FROM park WHERE copies = 1)
  UNION ALL
  SELECT property_code, 'Outdoor Parking', y1 + k - 1, average_surface[k], upload_id, uploaded_at
  FROM (SELECT *, generate_subscripts(average_surface, 1) AS k FROM park WHERE copies = 1)
  UNION ALL
  SELECT property_code, 'Storage', year, CASE WHEN len(q) > 0 THEN list_sum(q) / len(q) ELSE 0.0 END,
         upload_id, uploaded_at
  FROM stor_years WHERE copies = 1
),
comps AS (
  SELECT property_code, category, CAST(year AS INTEGER) AS year, comp_price, upload_id FROM (
    SELECT *, row_number() OVER (PARTITION BY property_code, category, year
                                 ORDER BY uploaded_at DESC, upload_id DESC) AS rk
    FROM comp_rows) WHERE rk = 1
)"""

# Shared prefix: everything from the manifest through KPIs, prices and competitor prices.
_ALL = _KPIS + _COMPS.replace(_VERDICTS, "", 1)

VALIDATE_UPLOADS_SQL = f"WITH {_VERDICTS} SELECT * FROM verdicts"

REPORT_PERIODS_SQL = f"WITH {_PERIODS} SELECT * FROM periods"

LATE_UPLOADS_SQL = f"""WITH {_PERIODS}
SELECT upload_id, portfolio, period, uploaded_at, days_late, is_current, replaced_earlier FROM (
  SELECT *, CAST(datediff('day', CAST(period AS DATE) + 45, CAST(uploaded_at AS DATE)) AS INTEGER) AS days_late,
         row_number() OVER (PARTITION BY portfolio, period ORDER BY uploaded_at, upload_id) > 1 AS replaced_earlier
  FROM periods) WHERE days_late >= 1"""

MISSING_REPORT_MONTHS_SQL = f"""WITH {_PERIODS},
span AS (SELECT portfolio, min(period) AS lo, max(period) AS hi FROM periods GROUP BY portfolio),
months AS (SELECT portfolio, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS period FROM span)
SELECT m.portfolio, m.period,
       EXISTS (SELECT 1 FROM named n JOIN verdicts v USING (upload_id)
               WHERE n.kind = 'rent_roll' AND NOT v.ok AND n.portfolio = m.portfolio
                 AND n.named_period = m.period) AS had_invalid_upload
FROM months m
WHERE NOT EXISTS (SELECT 1 FROM periods p WHERE p.portfolio = m.portfolio AND p.period = m.period)"""

INGEST_RENT_ROLLS_SQL = f"WITH {_LEASES} SELECT * FROM leases"

REPORT_PROPERTIES_SQL = f"WITH {_LEASES} SELECT * FROM properties"

REPORT_LINE_AUDIT_SQL = f"""WITH {_LINES}
SELECT upload_id, portfolio, period, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) FILTER (line_class = 'marker') AS BIGINT) AS marker,
  CAST(count(*) FILTER (line_class = 'header') AS BIGINT) AS header,
  CAST(count(*) FILTER (line_class = 'before_header') AS BIGINT) AS before_header,
  CAST(count(*) FILTER (line_class = 'excluded') AS BIGINT) AS excluded,
  CAST(count(*) FILTER (line_class = 'unclassified') AS BIGINT) AS unclassified,
  CAST(count(*) FILTER (line_class = 'unit') AS BIGINT) AS unit
FROM classified GROUP BY ALL"""

UNPARSEABLE_LEASE_DATES_SQL = f"""WITH {_LINES},
dates AS (
  SELECT upload_id, row_no, 'lease_from' AS column_name, lease_from AS raw_text, portfolio, period, property_code
  FROM classified WHERE line_class = 'unit'
  UNION ALL
  SELECT upload_id, row_no, 'lease_to', lease_to, portfolio, period, property_code
  FROM classified WHERE line_class = 'unit'
)
SELECT * FROM dates
WHERE regexp_replace(raw_text, '^\\s+|\\s+$', '', 'g') <> '' AND ({_date('raw_text')}) IS NULL"""

UNCLASSIFIED_UNITS_SQL = f"""WITH {_LINES}
SELECT period, description,
       CASE WHEN coalesce(contains(description, 'Bike'), false) THEN 'excluded' ELSE 'unmatched' END AS reason,
       CAST(count(*) AS BIGINT) AS lines
FROM classified WHERE line_class IN ('excluded', 'unclassified') GROUP BY ALL"""

REPEATED_REPORT_LINES_SQL = """
SELECT upload_id, row_no, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT (code, description, market_rent, current_rent, lease_from, lease_to, tenant,
                       deposit, balance, remarks)) = 1 AS identical
FROM rent_roll_rows GROUP BY upload_id, row_no HAVING count(*) > 1"""

LEASE_FLAGS_SQL = f"""WITH {_LEASES}
SELECT upload_id, row_no, property_code, category, period, term_months, occupied, future_move_in,
       imminent_move_in, recent_move_in, moving_out FROM flagged"""

EXPIRING_UNITS_SQL = f"""WITH {_LEASES},
last_report AS (SELECT portfolio, max(period) AS period FROM periods GROUP BY portfolio)
SELECT upload_id, row_no, portfolio, period, property_code, unit_code, category, lease_to,
       CAST(datediff('day', period, lease_to) AS INTEGER) AS days_left
FROM leases JOIN last_report USING (portfolio, period)
WHERE datediff('day', period, lease_to) BETWEEN 0 AND 91"""

LEASE_EXPIRY_SCHEDULE_SQL = f"""WITH {_LEASES}
SELECT property_code, category, period, CAST(date_trunc('month', lease_to) AS DATE) AS expiry_month,
       CAST(count(*) AS BIGINT) AS leases
FROM leases
WHERE lease_to IS NOT NULL
  AND date_trunc('month', lease_to) BETWEEN period + INTERVAL 1 MONTH AND period + INTERVAL 12 MONTH
GROUP BY ALL"""

UPCOMING_MOVE_INS_SQL = f"""WITH {_LEASES}
SELECT property_code, category, period, CAST(count(*) AS BIGINT) AS units,
       CAST(sum(future_move_in) AS BIGINT) AS future_move_ins,
       CAST(sum(imminent_move_in) AS BIGINT) AS imminent_move_ins,
       CAST(sum(recent_move_in) AS BIGINT) AS recent_move_ins
FROM flagged GROUP BY ALL"""

RENT_TO_MARKET_GAP_SQL = f"""WITH {_LEASES}
SELECT property_code, category, period, CAST(count(*) AS BIGINT) AS units_compared,
       (avg(current_rent - market_rent)) AS mean_gap,
       (avg(CASE WHEN current_rent < market_rent THEN 1.0 ELSE 0.0 END)) AS below_market_share
FROM flagged
WHERE occupied = 1 AND market_rent IS NOT NULL AND market_rent <> 0
  AND current_rent IS NOT NULL AND current_rent <> 0
GROUP BY ALL"""

LEASE_TERM_STATS_SQL = f"""WITH {_LEASES}
SELECT category, period, CAST(count(*) AS BIGINT) AS leases, (avg(term_months)) AS mean_term,
       min(term_months) AS min_term, (quantile_cont(term_months, 0.5)) AS median_term,
       max(term_months) AS max_term
FROM flagged WHERE term_months IS NOT NULL GROUP BY ALL"""

NEW_PROPERTIES_BY_PERIOD_SQL = f"""WITH {_LEASES}
SELECT portfolio, property_code, min(period) AS first_period FROM properties GROUP BY ALL"""

PROPERTIES_MISSING_FROM_LATEST_SQL = f"""WITH {_LEASES},
last_report AS (SELECT portfolio, max(period) AS latest_period FROM properties GROUP BY portfolio)
SELECT p.portfolio, p.property_code, p.period AS previous_period, l.latest_period
FROM properties p JOIN last_report l ON p.portfolio = l.portfolio
                                   AND p.period = CAST(l.latest_period - INTERVAL 1 MONTH AS DATE)
WHERE NOT EXISTS (SELECT 1 FROM properties q
                  WHERE q.portfolio = p.portfolio AND q.property_code = p.property_code
                    AND q.period = l.latest_period)"""

PORTFOLIO_KPI_ROLLUP_SQL = f"""WITH {_LEASES}
SELECT 'portfolio' AS level, portfolio, category, period, CAST(count(*) AS BIGINT) AS total_units,
       CAST(sum(occupied) AS BIGINT) AS occupied_units, {_pct('sum(occupied)', 'count(*)')} AS occupancy_pct
FROM flagged GROUP BY portfolio, category, period
UNION ALL
SELECT 'all', NULL, category, period, CAST(count(*) AS BIGINT), CAST(sum(occupied) AS BIGINT),
       {_pct('sum(occupied)', 'count(*)')}
FROM flagged GROUP BY category, period"""

MONTHLY_KPIS_SQL = f"WITH {_KPIS} SELECT * FROM kpis"

LATEST_PERIOD_SQL = f"WITH {_KPIS} SELECT period, strftime(period, '%Y%b') AS label FROM latest"

PREVIOUS_MONTH_PRICES_SQL = f"WITH {_KPIS} SELECT * FROM prev_prices"

OCCUPANCY_MOVING_AVERAGE_SQL = f"""WITH {_KPIS}
SELECT k.property_code, k.category, k.period, k.occupancy_pct,
       (avg(o.occupancy_pct)) AS avg_occupancy_3m, CAST(count(*) AS INTEGER) AS months_used
FROM kpis k JOIN kpis o ON o.property_code = k.property_code AND o.category = k.category
                       AND o.period BETWEEN k.period - INTERVAL 2 MONTH AND k.period
GROUP BY k.property_code, k.category, k.period, k.occupancy_pct"""

KPI_MONTH_OVER_MONTH_SQL = f"""WITH {_KPIS}
SELECT k.property_code, k.category, k.period, k.occupancy_pct, p.occupancy_pct AS prev_occupancy_pct,
       (k.occupancy_pct - p.occupancy_pct) AS occupancy_change, k.total_units,
       p.total_units AS prev_total_units, k.total_units - p.total_units AS units_change
FROM kpis k LEFT JOIN kpis p ON p.property_code = k.property_code AND p.category = k.category
                            AND p.period = CAST(k.period - INTERVAL 1 MONTH AS DATE)"""

VACANCY_STREAKS_SQL = f"""WITH {_KPIS},
vac AS (
  SELECT property_code, category, period,
         (year(period) * 12 + month(period))
           - row_number() OVER (PARTITION BY property_code, category ORDER BY period) AS grp
  FROM kpis WHERE total_units > 0 AND occupied_units = 0
)
SELECT property_code, category, min(period) AS start_period, max(period) AS end_period,
       CAST(count(*) AS INTEGER) AS months
FROM vac GROUP BY property_code, category, grp"""

INGEST_PRICE_BOOKS_SQL = f"WITH {_COMPS} SELECT property_code, category, year, (comp_price) AS comp_price, upload_id FROM comps"

DUPLICATE_COMPETITOR_ROWS_SQL = f"""WITH {_COMPS}
SELECT upload_id, 'Parking Rev' AS sheet, row_no, property_code, CAST(copies AS BIGINT) AS copies
FROM park WHERE copies > 1
UNION ALL
SELECT upload_id, 'Storage Rev', row_no, property_code, CAST(copies AS BIGINT) FROM stor WHERE copies > 1"""

COMPETITOR_PRICE_HISTORY_SQL = f"""WITH {_COMPS}
SELECT c.property_code, c.category, c.year, (c.comp_price) AS comp_price,
       (p.comp_price) AS prev_price, (c.comp_price - p.comp_price) AS change
FROM comps c JOIN comps p ON p.property_code = c.property_code AND p.category = c.category
                         AND p.year = c.year - 1"""

KPIS_WITH_COMPETITOR_PRICES_SQL = f"""WITH {_ALL}
SELECT k.*, (coalesce(c.comp_price, 0.0)) AS comp_price
FROM kpis k LEFT JOIN comps c ON c.property_code = k.property_code AND c.category = k.category
                             AND c.year = year(k.period)"""

MISSING_COMPETITOR_PRICES_SQL = f"""WITH {_ALL}
SELECT k.property_code, k.category, k.period,
       CASE WHEN c.property_code IS NULL THEN 'no_row' WHEN c.comp_price IS NULL THEN 'null'
            WHEN c.comp_price = 0 THEN 'zero' END AS reason
FROM kpis k LEFT JOIN comps c ON c.property_code = k.property_code AND c.category = k.category
                             AND c.year = year(k.period)
WHERE k.period = (SELECT period FROM latest) AND NOT coalesce(c.comp_price > 0, false)
  AND (c.property_code IS NULL OR c.comp_price IS NULL OR c.comp_price = 0)"""

STORAGE_REVENUE_PER_UNIT_SQL = f"""WITH {_COMPS}
SELECT upload_id, row_no, property_code, CAST(k AS INTEGER) AS month_index,
       monthly[k].occupied_units AS occupied_units, monthly[k].revenue AS revenue,
       CASE WHEN monthly[k].occupied_units IS NULL OR monthly[k].occupied_units = 0 THEN 0.0
            WHEN monthly[k].revenue IS NULL THEN NULL
            ELSE monthly[k].revenue / monthly[k].occupied_units END AS avg_revenue
FROM (SELECT *, generate_subscripts(monthly, 1) AS k FROM stor)"""

STORAGE_CAPACITY_UTILISATION_SQL = f"""WITH {_COMPS}
SELECT upload_id, row_no, property_code, units_available, occupied_units,
       CASE WHEN units_available IS NULL OR units_available = 0 OR occupied_units IS NULL THEN 0.0
            ELSE occupied_units / units_available END AS utilisation
FROM stor"""

STORAGE_COMPETITOR_AVERAGE_SQL = f"""WITH {_COMPS}
SELECT upload_id, row_no, property_code, CAST(year AS INTEGER) AS year, CAST(len(q) AS INTEGER) AS quotes_used,
       (CASE WHEN len(q) > 0 THEN list_sum(q) / len(q) ELSE 0.0 END) AS average_charge
FROM stor_years"""

STORAGE_COMPETITOR_GAP_SQL = f"""WITH {_COMPS}
SELECT upload_id, row_no, property_code, CAST(year AS INTEGER) AS year, own_charge, average_charge,
       (coalesce(own_charge - average_charge, 0.0)) AS gap
FROM (SELECT *, own AS own_charge,
             (CASE WHEN len(q) > 0 THEN list_sum(q) / len(q) ELSE 0.0 END) AS average_charge
      FROM stor_years)"""

PRICE_BOUNDS_SQL = f"""WITH {_KPIS}
SELECT property_code, category, period, market_price, weight, lower, upper FROM bounds"""

COMPETITOR_CAPPED_BOUNDS_SQL = f"""WITH {_ALL}
SELECT b.property_code, b.category, b.period, b.weight, b.lower,
       (CASE WHEN c.comp_price IS NOT NULL AND c.comp_price <> 0 THEN least(b.upper, 1.05 * c.comp_price)
             ELSE b.upper END) AS upper,
       (c.comp_price) AS comp_price, coalesce(c.comp_price IS NOT NULL AND c.comp_price <> 0, false) AS capped
FROM bounds b LEFT JOIN comps c ON c.property_code = b.property_code AND c.category = b.category
                               AND c.year = year(b.period)"""

OPTIMAL_PRICES_SQL = f"""WITH {_KPIS}
SELECT property_code, category, period, weight, (price) AS price, status FROM prices"""

PRICING_OBJECTIVE_SQL = f"""WITH {_KPIS}
SELECT category, CAST(count(*) AS BIGINT) AS properties,
       CAST(count(*) FILTER (status = 'infeasible') AS BIGINT) AS infeasible,
       (coalesce(sum(weight * price), 0.0)) AS objective
FROM prices GROUP BY category"""

REVENUE_IMPACT_SQL = f"""WITH {_KPIS},
pairs AS (
  SELECT p.category, p.price, p.weight, k.total_units AS u, k.current_price AS base_price
  FROM prices p JOIN kpis k ON k.property_code = p.property_code AND k.category = p.category
                           AND k.period = p.period
)
SELECT category, CAST(count(*) AS BIGINT) AS properties,
       (sum(base_price * u * weight * 0.01)) AS current_revenue,
       (sum(coalesce(price, 0.0) * u * weight * 0.01)) AS optimized_revenue,
       (sum(coalesce(price, 0.0) * u * weight * 0.01) - sum(base_price * u * weight * 0.01)) AS change
FROM pairs GROUP BY category"""

PRICE_RECOMMENDATIONS_SQL = f"""WITH {_KPIS}
SELECT p.property_code, p.category, p.period, (p.price) AS optimized_price,
       (q.previous_price) AS previous_price, (p.price - q.previous_price) AS difference, p.status
FROM prices p JOIN prev_prices q USING (property_code, category, period)"""

PRICE_RECOMMENDATION_HISTORY_SQL = f"""WITH {_KPIS},
all_prices AS (
  SELECT property_code, category, period,
    CASE WHEN greatest(0.0, market_price) > 1.1 * market_price THEN NULL
         WHEN occupancy_pct > 0 THEN 1.1 * market_price ELSE greatest(0.0, market_price) END AS price,
    CASE WHEN greatest(0.0, market_price) > 1.1 * market_price THEN 'infeasible'
         WHEN occupancy_pct > 0 THEN 'optimal' ELSE 'indifferent' END AS status
  FROM kpis
)
SELECT p.property_code, p.category, p.period, (p.price) AS optimized_price,
       (q.previous_price) AS previous_price, (p.price - q.previous_price) AS difference, p.status
FROM all_prices p JOIN prev_prices q USING (property_code, category, period)"""

PRICE_LIMIT_SCENARIOS_SQL = f"""WITH {_KPIS},
scen AS (SELECT * FROM (VALUES (0.9, 1.0), (0.9, 1.1), (1.0, 1.1), (1.0, 1.2)) s(lower_factor, upper_factor)),
sb AS (
  SELECT CAST(s.lower_factor AS DOUBLE) AS lower_factor, CAST(s.upper_factor AS DOUBLE) AS upper_factor,
         k.category, k.total_units, k.occupancy_pct AS weight,
         greatest(0.0, CAST(s.lower_factor AS DOUBLE) * k.market_price) AS lo,
         CAST(s.upper_factor AS DOUBLE) * k.market_price AS hi
  FROM kpis k CROSS JOIN scen s WHERE k.period = (SELECT period FROM latest)
),
sp AS (SELECT *, CASE WHEN lo > hi THEN NULL WHEN weight > 0 THEN hi ELSE lo END AS price FROM sb)
SELECT lower_factor, upper_factor, category, (coalesce(sum(weight * price), 0.0)) AS objective,
       (sum(coalesce(price, 0.0) * total_units * weight * 0.01)) AS optimized_revenue,
       CAST(count(*) FILTER (lo > hi) AS BIGINT) AS infeasible
FROM sp GROUP BY ALL"""

PRICE_POSITION_VS_COMPETITORS_SQL = f"""WITH {_ALL}
SELECT k.property_code, k.category, k.period, (k.current_price) AS current_price,
       (c.comp_price) AS comp_price, (k.current_price - c.comp_price) AS gap,
       (k.current_price / c.comp_price) AS ratio, k.current_price > c.comp_price AS above
FROM kpis k JOIN comps c ON c.property_code = k.property_code AND c.category = k.category
                        AND c.year = year(k.period)
WHERE c.comp_price > 0 AND k.current_price > 0"""

STORAGE_OCCUPANCY_RECONCILIATION_SQL = f"""WITH {_ALL},
sheet AS (
  SELECT property_code, upload_id, occupied_units AS sheet_occupied FROM (
    SELECT *, row_number() OVER (PARTITION BY property_code ORDER BY uploaded_at DESC, upload_id DESC) AS rk
    FROM stor WHERE copies = 1) WHERE rk = 1
)
SELECT s.property_code, s.upload_id, k.period, s.sheet_occupied, k.occupied_units AS roll_occupied,
       s.sheet_occupied - k.occupied_units AS difference
FROM sheet s JOIN kpis k ON k.property_code = s.property_code AND k.category = 'Storage'
                        AND k.period = (SELECT period FROM latest)"""

_METRICS = ["total_units", "occupied_units", "occupancy_pct", "new_leases", "ending_leases",
            "market_price", "current_price", "turnover_pct", "ending_lease_rate_pct"]
_KPI_TYPES = [("property_code", "string"), ("category", "string"), ("period", "date")] + [
    (m, "bigint" if m in ("total_units", "occupied_units", "new_leases", "ending_leases") else "double")
    for m in _METRICS]

_LONG = _KPIS + ",\nlong_kpis AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT category, period, property_code, '{m}' AS metric, CAST({m} AS DOUBLE) AS value FROM kpis"
    for m in _METRICS) + "\n)"

KPI_COLUMN_PROFILE_SQL = f"WITH {_KPIS}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, CAST(count({c}) AS BIGINT) AS non_null, "
    f"CAST(count(*) AS BIGINT) AS rows FROM kpis" for c, t in _KPI_TYPES)

KPI_SUMMARY_STATS_SQL = f"""WITH {_LONG}
SELECT category, period, metric, CAST(count(*) AS BIGINT) AS n, (avg(value)) AS mean,
       (stddev_samp(value)) AS stddev, (min(value)) AS min,
       (quantile_cont(value, 0.25)) AS q1, (quantile_cont(value, 0.5)) AS median,
       (quantile_cont(value, 0.75)) AS q3, (max(value)) AS max
FROM long_kpis GROUP BY ALL"""

KPI_CORRELATIONS_SQL = f"""WITH {_LONG}
SELECT a.category, a.metric AS metric_a, b.metric AS metric_b, CAST(count(*) AS BIGINT) AS n,
       (CASE WHEN count(*) < 2 OR stddev_samp(a.value) = 0 OR stddev_samp(b.value) = 0 THEN NULL
                  WHEN a.metric = b.metric THEN 1.0
                  ELSE greatest(-1.0, least(1.0, corr(a.value, b.value))) END) AS r
FROM long_kpis a JOIN long_kpis b
  ON a.category = b.category AND a.period = b.period AND a.property_code = b.property_code
GROUP BY a.category, a.metric, b.metric"""

OCCUPANCY_HISTOGRAM_SQL = f"""WITH {_KPIS},
rng AS (
  SELECT category, period,
         CASE WHEN min(occupancy_pct) = max(occupancy_pct) THEN min(occupancy_pct) - 0.5 ELSE min(occupancy_pct) END AS start,
         CASE WHEN min(occupancy_pct) = max(occupancy_pct) THEN max(occupancy_pct) + 0.5 ELSE max(occupancy_pct) END AS stop
  FROM kpis GROUP BY ALL
),
binned AS (
  SELECT k.category, k.period,
         least(9, CAST(floor((k.occupancy_pct - r.start) / ((r.stop - r.start) / 10.0)) AS INTEGER)) AS bin
  FROM kpis k JOIN rng r USING (category, period)
)
SELECT r.category, r.period, CAST(b.bin AS INTEGER) AS bin,
       (r.start + b.bin * ((r.stop - r.start) / 10.0)) AS lower,
       (r.start + (b.bin + 1) * ((r.stop - r.start) / 10.0)) AS upper,
       CAST((SELECT count(*) FROM binned x WHERE x.category = r.category AND x.period = r.period
                                              AND x.bin = b.bin) AS BIGINT) AS count
FROM rng r CROSS JOIN (SELECT unnest(range(10)) AS bin) b"""

OCCUPANCY_DENSITY_SQL = f"""WITH {_KPIS},
g AS (
  SELECT category, period, count(*) AS n, stddev_samp(occupancy_pct) AS s,
         min(occupancy_pct) AS lo, max(occupancy_pct) AS hi,
         stddev_samp(occupancy_pct) * pow(count(*), -0.2) AS h
  FROM kpis GROUP BY ALL HAVING count(*) >= 2 AND stddev_samp(occupancy_pct) > 0
),
dgrid AS (
  SELECT category, period, n, h, p AS point,
         (lo - 3 * h) + p * ((hi - lo + 6 * h) / 199.0) AS x
  FROM g CROSS JOIN (SELECT unnest(range(200)) AS p)
)
SELECT dgrid.category, dgrid.period, CAST(point AS INTEGER) AS point, (x) AS x,
       (avg(exp(-pow((x - k.occupancy_pct) / h, 2) / 2)) / (h * sqrt(2 * pi()))) AS density
FROM dgrid JOIN kpis k ON k.category = dgrid.category AND k.period = dgrid.period
GROUP BY dgrid.category, dgrid.period, point, x, h"""

MARKET_RENT_PERCENTILES_SQL = f"""WITH {_LEASES}
SELECT category, period, CAST(count(*) AS BIGINT) AS units,
       (quantile_cont(market_rent, 0.5)) AS p50, (quantile_cont(market_rent, 0.9)) AS p90
FROM leases WHERE market_rent IS NOT NULL AND market_rent <> 0 GROUP BY ALL"""

KPI_PANEL_UNPIVOT_SQL = f"""WITH {_KPIS},
props AS (SELECT DISTINCT category, property_code FROM kpis),
months AS (SELECT DISTINCT category, period FROM kpis)
SELECT p.property_code, p.category, m.period,
  coalesce(k.total_units, 0) AS total_units, coalesce(k.occupied_units, 0) AS occupied_units,
  coalesce(k.occupancy_pct, 0.0) AS occupancy_pct, coalesce(k.new_leases, 0) AS new_leases,
  coalesce(k.ending_leases, 0) AS ending_leases, coalesce(k.market_price, 0.0) AS market_price,
  coalesce(k.current_price, 0.0) AS current_price, coalesce(k.turnover_pct, 0.0) AS turnover_pct,
  coalesce(k.ending_lease_rate_pct, 0.0) AS ending_lease_rate_pct
FROM props p JOIN months m USING (category)
LEFT JOIN kpis k ON k.property_code = p.property_code AND k.category = p.category AND k.period = m.period"""

_STAND_IN = _KPIS + """,
scores AS (
  SELECT k.category, k.property_code, k.occupancy_pct AS actual, p.occupancy_pct AS predicted,
         k.occupancy_pct - p.occupancy_pct AS residual
  FROM kpis k JOIN kpis p ON p.property_code = k.property_code AND p.category = k.category
                         AND p.period = CAST(k.period - INTERVAL 1 MONTH AS DATE)
  WHERE k.period = (SELECT period FROM latest)
)"""

PREDICTION_RESIDUALS_SQL = f"""WITH {_STAND_IN}
SELECT category, property_code, actual, predicted, (residual) AS residual,
       min(actual) OVER w AS actual_min, max(actual) OVER w AS actual_max,
       min(predicted) OVER w AS predicted_min, max(predicted) OVER w AS predicted_max
FROM scores WINDOW w AS (PARTITION BY category)"""

MODEL_RMSE_SQL = f"""WITH {_STAND_IN}
SELECT category, CAST(count(*) AS BIGINT) AS n, (sqrt(avg(residual * residual))) AS rmse
FROM scores GROUP BY category"""

MISSING_HEADER_COLUMNS_SQL = """
SELECT upload_id, kind, s.name AS sheet,
       list_filter(['Code', 'Description', 'Market Rent', 'Current Rent', 'Lease From', 'Lease To'],
                   lambda c: NOT list_contains(coalesce(s.cells, CAST([] AS VARCHAR[])), c)) AS missing
FROM (SELECT upload_id, kind, unnest(sheets) AS s FROM file_uploads WHERE kind = 'rent_roll')
WHERE len(list_filter(['Code', 'Description', 'Market Rent', 'Current Rent', 'Lease From', 'Lease To'],
                      lambda c: NOT list_contains(coalesce(s.cells, CAST([] AS VARCHAR[])), c))) > 0
UNION ALL
SELECT upload_id, kind, sheet, missing FROM (
  SELECT upload_id, kind, 'Parking Rev' AS sheet,
         list_filter(['Average Garage', 'Average Surface'], lambda c: NOT list_contains(
           flatten(list_transform(list_filter(coalesce(sheets, []), lambda s: s.name = 'Parking Rev'),
                                  lambda s: coalesce(s.cells, CAST([] AS VARCHAR[])))), c)) AS missing
  FROM file_uploads WHERE kind = 'price_book'
  UNION ALL
  SELECT upload_id, kind, 'Storage Rev',
         list_filter(['Average Charge'], lambda c: NOT list_contains(
           flatten(list_transform(list_filter(coalesce(sheets, []), lambda s: s.name = 'Storage Rev'),
                                  lambda s: coalesce(s.cells, CAST([] AS VARCHAR[])))), c))
  FROM file_uploads WHERE kind = 'price_book'
) WHERE len(missing) > 0"""

OCCUPANCY_FEATURES_SQL = "WITH " + _LONG + _COMPS.replace(_VERDICTS, "", 1) + """,
metric_names AS (SELECT unnest(""" + str(_METRICS) + """) AS metric),
props AS (SELECT category, property_code, occupancy_pct AS label FROM kpis WHERE period = (SELECT period FROM latest)),
months AS (SELECT DISTINCT category, period FROM kpis),
kpi_features AS (
  SELECT p.category, p.property_code, m.metric || ':' || strftime(mo.period, '%Y-%m') AS feature,
         (coalesce(l.value, 0.0)) AS value, p.label
  FROM props p JOIN months mo USING (category) CROSS JOIN metric_names m
  LEFT JOIN long_kpis l ON l.category = p.category AND l.property_code = p.property_code
                       AND l.period = mo.period AND l.metric = m.metric
  WHERE NOT (m.metric = 'occupancy_pct' AND mo.period = (SELECT period FROM latest))
),
comp_features AS (
  SELECT p.category, p.property_code, 'comp_price:' || CAST(y.year AS VARCHAR) AS feature,
         (coalesce(c.comp_price, 0.0)) AS value, p.label
  FROM props p JOIN (SELECT DISTINCT category, year FROM comps) y USING (category)
  LEFT JOIN comps c ON c.property_code = p.property_code AND c.category = p.category AND c.year = y.year
)
SELECT * FROM kpi_features UNION ALL SELECT * FROM comp_features"""

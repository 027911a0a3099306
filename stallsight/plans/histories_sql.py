"""Reference SQL (DuckDB dialect) for the jobs of :mod:`stallsight.plans.histories`."""

from __future__ import annotations

from stallsight.plans.reference_sql import _KPIS, _LEASES, _PERIODS

_HISTORIES = """,
reported AS (
  SELECT *, row_number() OVER (PARTITION BY portfolio, property_code, unit_code, lease_from ORDER BY period, row_no) AS from_start,
         row_number() OVER (PARTITION BY portfolio, property_code, unit_code, lease_from ORDER BY period DESC, row_no) AS from_end,
         count(DISTINCT period) OVER (PARTITION BY portfolio, property_code, unit_code, lease_from) AS months
  FROM leases WHERE lease_from IS NOT NULL
),
histories AS (
  SELECT a.portfolio, a.property_code, a.unit_code, a.lease_from, z.category, a.period AS first_period, z.period AS last_period,
         a.months AS months_reported, a.current_rent AS first_rent, z.current_rent AS last_rent,
         a.lease_to AS first_lease_to, z.lease_to AS last_lease_to
  FROM reported a JOIN reported z USING (portfolio, property_code, unit_code, lease_from)
  WHERE a.from_start = 1 AND z.from_end = 1
)"""

LEASE_HISTORIES_SQL = f"WITH {_LEASES}{_HISTORIES} SELECT * FROM histories"

UNIT_RELETS_SQL = f"""WITH {_LEASES}{_HISTORIES},
pairs AS (
  SELECT b.*, a.lease_from AS prev_lease_from, a.last_lease_to AS prev_lease_to, a.last_rent AS prev_rent
  FROM histories b JOIN histories a USING (portfolio, property_code, unit_code)
  WHERE a.lease_from = (SELECT max(c.lease_from) FROM histories c
                        WHERE c.portfolio = b.portfolio AND c.property_code = b.property_code AND c.unit_code = b.unit_code
                          AND c.lease_from < b.lease_from)
)
SELECT portfolio, property_code, unit_code, lease_from, category, prev_lease_from, prev_lease_to,
       CAST(lease_from - prev_lease_to - 1 AS INTEGER) AS days_empty, prev_rent, first_rent AS new_rent,
       CASE WHEN first_rent <> 0 AND prev_rent <> 0 THEN first_rent - prev_rent END AS rent_change
FROM pairs"""

OCCUPANCY_BY_DAYS_SQL = f"""WITH {_KPIS}{_HISTORIES},
units AS (
  SELECT DISTINCT ON (portfolio, property_code, unit_code, period) portfolio, property_code, unit_code, period, category
  FROM leases ORDER BY portfolio, property_code, unit_code, period, row_no
),
days AS (
  SELECT u.*, CAST(unnest(generate_series(u.period, last_day(u.period), INTERVAL 1 DAY)) AS DATE) AS day FROM units u
),
covered AS (
  SELECT DISTINCT d.portfolio, d.property_code, d.unit_code, d.day
  FROM days d JOIN histories h USING (portfolio, property_code, unit_code)
  WHERE d.day BETWEEN h.lease_from AND coalesce(h.last_lease_to, last_day(h.last_period))
),
counted AS (
  SELECT property_code, d.category, d.period, count(*) AS unit_days, count(c.day) AS let_days,
         count(DISTINCT (d.portfolio, d.unit_code)) AS units
  FROM days d LEFT JOIN covered c USING (portfolio, property_code, unit_code, day) GROUP BY ALL
)
SELECT c.property_code, c.category, c.period, units, unit_days, let_days, let_days / unit_days * 100 AS let_pct,
       k.occupancy_pct AS reported_pct
FROM counted c LEFT JOIN kpis k USING (property_code, category, period)"""

PRICE_RESPONSE_SQL = f"""WITH {_KPIS},
cases AS (
  SELECT k.category, (k.current_price / b.current_price - 1) * 100 AS x, a.occupancy_pct - k.occupancy_pct AS y
  FROM kpis k
  JOIN kpis b ON b.property_code = k.property_code AND b.category = k.category AND b.period = k.period - INTERVAL 1 MONTH
  JOIN kpis a ON a.property_code = k.property_code AND a.category = k.category AND a.period = k.period + INTERVAL 1 MONTH
  WHERE k.total_units > 0 AND a.total_units > 0 AND b.total_units > 0 AND k.current_price > 0 AND b.current_price > 0
)
SELECT category, count(*) AS cases, avg(x) AS mean_price_change, avg(y) AS mean_occupancy_change,
       CASE WHEN min(x) < max(x) THEN (avg(x * y) - avg(x) * avg(y)) / (avg(x * x) - avg(x) * avg(x)) END AS slope
FROM cases GROUP BY category"""

_LINE = "code, description, tenant, market_rent, current_rent, deposit, lease_from, lease_to, balance, remarks"

_ALL_UPLOADS = _PERIODS + """,
every AS (
  SELECT upload_id, upload_id IN (SELECT upload_id FROM pending_uploads) AS pending, portfolio, period, uploaded_at FROM periods
),
lines AS (SELECT DISTINCT * FROM (SELECT * FROM rent_roll_rows UNION ALL BY NAME SELECT * FROM pending_rows))"""
# Stored and pending uploads are read as one manifest here.
_ALL_UPLOADS = _ALL_UPLOADS.replace("FROM file_uploads", "FROM (SELECT * FROM file_uploads UNION ALL BY NAME SELECT * FROM pending_uploads)", 1)

#: Every column but the fingerprint, whose value is free.
RENT_ROLL_LINE_FINGERPRINTS_SQL = f"""WITH {_ALL_UPLOADS},
contents AS (
  SELECT e.*, coalesce(c.lines, 0) AS lines, c.content
  FROM every e LEFT JOIN (SELECT upload_id, count(*) AS lines, list(t ORDER BY row_no) AS content
                          FROM (SELECT upload_id, row_no, ({_LINE}, row_no) AS t FROM lines) GROUP BY upload_id) c USING (upload_id)
),
firsts AS (
  SELECT *, first_value(upload_id) OVER (PARTITION BY portfolio, period, content ORDER BY uploaded_at, upload_id) AS first_id FROM contents
)
SELECT upload_id, pending, portfolio, period, lines,
       CASE WHEN lines > 0 AND first_id <> upload_id THEN first_id END AS repeats_upload_id,
       lines > 0 AND first_id <> upload_id AS is_repeat
FROM firsts"""

MISFILED_REPORTS_SQL = f"""WITH {_ALL_UPLOADS},
contents AS (
  SELECT DISTINCT upload_id, {_LINE}
  FROM lines JOIN every USING (upload_id) WHERE code IS NOT NULL
),
sizes AS (SELECT upload_id, count(*) AS size FROM contents GROUP BY upload_id),
hashed AS (SELECT upload_id, md5(CAST(({_LINE}) AS VARCHAR)) AS line
           FROM contents),
common AS (SELECT b.upload_id, a.upload_id AS like_upload_id, count(*) AS common
           FROM hashed a JOIN hashed b ON a.line = b.line AND a.upload_id <> b.upload_id GROUP BY ALL)
SELECT c.upload_id, b.portfolio, b.period, c.like_upload_id, a.portfolio AS like_portfolio, a.period AS like_period,
       common / (sb.size + sa.size - common) AS share
FROM common c JOIN every b ON b.upload_id = c.upload_id JOIN every a ON a.upload_id = c.like_upload_id
JOIN sizes sb ON sb.upload_id = c.upload_id JOIN sizes sa ON sa.upload_id = c.like_upload_id
WHERE (b.uploaded_at, b.upload_id) > (a.uploaded_at, a.upload_id) AND (a.portfolio <> b.portfolio OR a.period <> b.period)
  AND common / (sb.size + sa.size - common) >= 0.9"""

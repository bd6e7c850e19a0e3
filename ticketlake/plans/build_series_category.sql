-- Gap-free daily KPI series per category: lags, trailing means, targets.
WITH seg AS (SELECT DISTINCT category FROM kpi_incidents),
cnt AS (
  SELECT category, opened_date, count(*) AS n FROM kpi_incidents
  WHERE opened_date BETWEEN DATE '2023-01-02' AND DATE '2025-12-31'
  GROUP BY ALL
),
dense AS (
  SELECT c.opened_date, s.category, CAST(coalesce(cnt.n, 0) AS BIGINT) AS incidents
  FROM calendar c CROSS JOIN seg s
  LEFT JOIN cnt ON cnt.category IS NOT DISTINCT FROM s.category AND cnt.opened_date = c.opened_date
)
SELECT opened_date, category, incidents,
  lag(incidents, 1) OVER w AS lag_1d,
  lag(incidents, 7) OVER w AS lag_7d,
  lag(incidents, 14) OVER w AS lag_14d,
  ((200 * sum(incidents) OVER w7 + count(*) OVER w7) // (2 * count(*) OVER w7)) / 100.0 AS avg_7d,
  ((200 * sum(incidents) OVER w14 + count(*) OVER w14) // (2 * count(*) OVER w14)) / 100.0 AS avg_14d,
  lead(incidents, 1) OVER w AS target_1d,
  lead(incidents, 7) OVER w AS target_7d
FROM dense
WINDOW w AS (PARTITION BY category ORDER BY opened_date),
  w7 AS (PARTITION BY category ORDER BY opened_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
  w14 AS (PARTITION BY category ORDER BY opened_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)

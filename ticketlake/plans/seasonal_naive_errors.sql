-- Same-weekday-last-week baseline errors per product over 2025-12-01..2025-12-24.
WITH series AS (
WITH seg AS (SELECT DISTINCT product FROM kpi_incidents),
cnt AS (
  SELECT product, opened_date, count(*) AS n FROM kpi_incidents
  WHERE opened_date BETWEEN DATE '2023-01-02' AND DATE '2025-12-31'
  GROUP BY ALL
),
dense AS (
  SELECT c.opened_date, s.product, CAST(coalesce(cnt.n, 0) AS BIGINT) AS incidents
  FROM calendar c CROSS JOIN seg s
  LEFT JOIN cnt ON cnt.product IS NOT DISTINCT FROM s.product AND cnt.opened_date = c.opened_date
)
SELECT opened_date, product, incidents,
  lag(incidents, 1) OVER w AS lag_1d,
  lag(incidents, 7) OVER w AS lag_7d,
  lag(incidents, 14) OVER w AS lag_14d,
  ((200 * sum(incidents) OVER w7 + count(*) OVER w7) // (2 * count(*) OVER w7)) / 100.0 AS avg_7d,
  ((200 * sum(incidents) OVER w14 + count(*) OVER w14) // (2 * count(*) OVER w14)) / 100.0 AS avg_14d,
  lead(incidents, 1) OVER w AS target_1d,
  lead(incidents, 7) OVER w AS target_7d
FROM dense
WINDOW w AS (PARTITION BY product ORDER BY opened_date),
  w7 AS (PARTITION BY product ORDER BY opened_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
  w14 AS (PARTITION BY product ORDER BY opened_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT product, count(*) AS days, avg(abs(target_7d - incidents)) AS mae,
  sqrt(avg((target_7d - incidents) * (target_7d - incidents))) AS rmse
FROM series WHERE opened_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-24'
GROUP BY product

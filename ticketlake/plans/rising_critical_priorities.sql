-- Days on which a product's high or medium KPI incidents exceed what the four weeks before led to expect.
WITH counts AS (
  SELECT product, priority_rank, opened_date, count(*) AS n FROM current_incidents
  WHERE kpi_reported AND priority_rank IN (2, 3) AND opened_date IS NOT NULL GROUP BY ALL
),
days AS (
  SELECT c.opened_date AS day, k.product, k.priority_rank
  FROM calendar c CROSS JOIN (SELECT DISTINCT product, priority_rank FROM counts) k
  WHERE c.opened_date >= DATE '2023-02-05'
),
sums AS (
  SELECT d.day, d.product, d.priority_rank,
    CAST(coalesce(sum(n) FILTER (WHERE opened_date > day - 7), 0) AS BIGINT) AS recent_7d,
    coalesce(sum(n) FILTER (WHERE opened_date <= day - 7), 0) / 4.0 AS baseline_7d
  FROM days d LEFT JOIN counts c ON c.product = d.product AND c.priority_rank = d.priority_rank
    AND c.opened_date BETWEEN d.day - 34 AND d.day
  GROUP BY ALL
)
SELECT * FROM sums
WHERE recent_7d - greatest(baseline_7d, 1) > 3 * sqrt(greatest(baseline_7d, 1))

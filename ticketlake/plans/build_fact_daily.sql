-- KPI rows per day, product, category and priority with breaches and mean duration.
WITH dp AS (SELECT row_number() OVER (ORDER BY product) AS k, product FROM (SELECT DISTINCT product FROM clean_incidents)),
dc AS (SELECT row_number() OVER (ORDER BY category) AS k, category FROM (SELECT DISTINCT category FROM clean_incidents)),
g AS (
  SELECT opened_date, product, category, priority_rank,
    count(*) AS incidents, count(*) FILTER (WHERE kpi_breached) AS breaches,
    sum(duration_s) AS s, count(duration_s) AS n
  FROM kpi_incidents GROUP BY ALL
)
SELECT CAST(strftime(g.opened_date, '%Y%m%d') AS INTEGER) AS date_key,
  CAST(dp.k AS INTEGER) AS product_key, CAST(dc.k AS INTEGER) AS category_key,
  g.priority_rank, g.incidents, g.breaches,
  CASE WHEN g.n > 0 THEN CAST((20 * g.s + g.n) // (2 * g.n) AS DOUBLE) / 10.0 END AS avg_duration_s
FROM g LEFT JOIN dp ON dp.product = g.product LEFT JOIN dc ON dc.category = g.category

-- The atomic incident fact with its dimension keys.
WITH dp AS (SELECT row_number() OVER (ORDER BY product) AS k, product FROM (SELECT DISTINCT product FROM clean_incidents)),
dc AS (SELECT row_number() OVER (ORDER BY category) AS k, category FROM (SELECT DISTINCT category FROM clean_incidents)),
dt AS (SELECT row_number() OVER (ORDER BY team NULLS FIRST) AS k, team FROM (SELECT DISTINCT team FROM clean_incidents))
SELECT c.incident_id,
  CAST(strftime(c.opened_date, '%Y%m%d') AS INTEGER) AS date_key,
  CAST(dp.k AS INTEGER) AS product_key, CAST(dc.k AS INTEGER) AS category_key,
  CAST(dt.k AS INTEGER) AS team_key,
  c.priority_rank, c.subcategory, c.config_item, c.status, c.opened_by, c.duration_s,
  c.has_parent, c.kpi_reported, c.kpi_eligible, c.kpi_divergent, c.kpi_breached,
  c.duration_outlier, c.opened_at, c.resolved_at, c.closed_at
FROM clean_incidents c
LEFT JOIN dp ON dp.product = c.product
LEFT JOIN dc ON dc.category = c.category
LEFT JOIN dt ON dt.team = c.team

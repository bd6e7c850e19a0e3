-- KPI incidents, breaches and mean duration per product and month.
SELECT product, strftime(opened_date, '%Y-%m') AS month, count(*) AS incidents,
  count(*) FILTER (WHERE kpi_breached) AS breaches, avg(duration_s) AS mean_duration_s
FROM kpi_incidents GROUP BY 1, 2

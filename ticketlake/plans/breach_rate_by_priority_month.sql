-- KPI incidents, breaches and breach rate per priority rank and month.
SELECT priority_rank, strftime(opened_date, '%Y-%m') AS month, count(*) AS incidents,
  count(*) FILTER (WHERE kpi_breached) AS breaches,
  100.0 * count(*) FILTER (WHERE kpi_breached) / count(*) AS breach_pct
FROM kpi_incidents GROUP BY 1, 2

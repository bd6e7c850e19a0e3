-- Rows per opening month: all, monitoring-opened, KPI-reported.
SELECT strftime(c.opened_at, '%Y-%m') AS month, count(*) AS all_rows,
  count(*) FILTER (WHERE c.opened_by = 'Monitoramento') AS monitoring_rows,
  count(*) FILTER (WHERE c.kpi_reported) AS kpi_rows
FROM clean_incidents c WHERE c.opened_at IS NOT NULL GROUP BY 1

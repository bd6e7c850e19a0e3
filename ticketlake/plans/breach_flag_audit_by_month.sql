-- The source's breach flag against duration over SLA, per opening month.
SELECT strftime(opened_date, '%Y-%m') AS month, count(*) AS kpi_rows,
  count(*) FILTER (WHERE kpi_breached) AS flagged_breaches,
  count(*) FILTER (WHERE duration_s > CAST(sla_s AS BIGINT)) AS computed_breaches,
  count(*) FILTER (WHERE kpi_breached AND NOT duration_s > CAST(sla_s AS BIGINT)) AS flag_only,
  count(*) FILTER (WHERE NOT kpi_breached AND duration_s > CAST(sla_s AS BIGINT)) AS duration_only
FROM kpi_incidents GROUP BY 1

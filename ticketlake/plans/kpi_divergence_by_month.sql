-- Months where the KPI flag and the rule disagree, by direction.
SELECT strftime(opened_date, '%Y-%m') AS month,
  count(*) FILTER (WHERE kpi_reported) AS flagged_ineligible,
  count(*) FILTER (WHERE NOT kpi_reported) AS eligible_unflagged
FROM clean_incidents WHERE kpi_divergent GROUP BY 1

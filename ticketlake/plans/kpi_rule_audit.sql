-- Source KPI flag against the KPI rule in both directions.
SELECT count(*) FILTER (WHERE kpi_reported AND NOT kpi_eligible) AS flagged_ineligible,
  count(*) FILTER (WHERE NOT kpi_reported AND kpi_eligible) AS eligible_unflagged
FROM clean_incidents

-- KPI incidents lasting over ten SLAs, per raw breach token.
SELECT b.breach_token, count(*) AS outliers
FROM incident_extract b
LEFT JOIN sla_policy s ON s.priority_rank = TRY_CAST(regexp_extract(b.priority, '^(\d)', 1) AS INTEGER)
WHERE b.kpi_token = 'SIM'
  AND TRY_CAST(trunc(TRY_CAST(b.duration_s AS DECIMAL(38, 6))) AS BIGINT) > CAST(s.sla_seconds AS BIGINT) * 10
GROUP BY b.breach_token

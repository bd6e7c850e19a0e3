-- Bronze rows with their times and duration parsed by the clean-layer rules.
SELECT *,
  CASE WHEN regexp_matches(opened_at, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$')
       THEN TRY_CAST(replace(opened_at, 'T', ' ') AS TIMESTAMP) END AS p_opened_at,
  CASE WHEN regexp_matches(resolved_at, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$')
       THEN TRY_CAST(replace(resolved_at, 'T', ' ') AS TIMESTAMP) END AS p_resolved_at,
  CASE WHEN regexp_matches(closed_at, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$')
       THEN TRY_CAST(replace(closed_at, 'T', ' ') AS TIMESTAMP) END AS p_closed_at,
  TRY_CAST(trunc(TRY_CAST(duration_s AS DECIMAL(38, 6))) AS BIGINT) AS p_duration_s
FROM incident_extract

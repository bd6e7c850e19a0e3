-- Rows whose stated duration is more than 60 s from the implied one.
WITH d AS (
  SELECT incident_id, source_file, p_duration_s AS duration_s,
    date_diff('second', p_opened_at, coalesce(p_resolved_at, p_closed_at)) AS implied_s
  FROM parsed_extract
)
SELECT incident_id, source_file, duration_s, implied_s, duration_s - implied_s AS difference_s
FROM d WHERE abs(duration_s - implied_s) > 60

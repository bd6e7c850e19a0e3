-- Stated duration against the one implied by the timestamps.
WITH d AS (
  SELECT duration_s AS stated,
    date_diff('second', opened_at, coalesce(resolved_at, closed_at)) AS implied
  FROM clean_incidents
)
SELECT count(*) FILTER (WHERE abs(stated - implied) > 60) AS mismatched,
  count(*) FILTER (WHERE stated IS NOT NULL AND implied IS NOT NULL) AS compared,
  count(*) FILTER (WHERE stated IS NULL OR implied IS NULL) AS unknown
FROM d

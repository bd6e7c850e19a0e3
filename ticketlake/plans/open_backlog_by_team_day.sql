-- Incidents opened, ended and still open per team at the end of every day.
WITH spans AS (
  SELECT team, opened_date, CAST(coalesce(resolved_at, closed_at) AS DATE) AS ended_date
  FROM current_incidents WHERE opened_at IS NOT NULL
),
days AS (
  SELECT CAST(unnest(generate_series(min(opened_date), max(opened_date), INTERVAL 1 DAY)) AS DATE) AS day FROM spans
)
SELECT d.day, t.team,
  count(*) FILTER (WHERE s.opened_date = d.day) AS opened,
  count(*) FILTER (WHERE s.ended_date = d.day) AS ended,
  count(*) FILTER (WHERE s.opened_date <= d.day AND (s.ended_date IS NULL OR s.ended_date > d.day)) AS open_at_end
FROM days d CROSS JOIN (SELECT DISTINCT team FROM spans) t
JOIN spans s ON s.team IS NOT DISTINCT FROM t.team
GROUP BY d.day, t.team

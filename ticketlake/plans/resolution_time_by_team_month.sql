-- Resolution-time statistics per team and opening month.
WITH t AS (
  SELECT team, strftime(opened_date, '%Y-%m') AS month,
    date_diff('second', opened_at, coalesce(resolved_at, closed_at)) AS s
  FROM clean_incidents
)
SELECT team, month, count(*) AS rows, count(s) AS timed, avg(s) AS mean_s,
  min(s) AS min_s, max(s) AS max_s
FROM t GROUP BY team, month

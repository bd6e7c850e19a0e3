-- Opening-to-landing delay per opening month.
WITH r AS (
  SELECT strftime(x.p_opened_at, '%Y-%m') AS month,
    date_diff('day', CAST(x.p_opened_at AS DATE), CAST(l.landed_at AS DATE)) AS delay
  FROM parsed_extract x JOIN landed_files l ON l.file_name = x.source_file
  WHERE x.p_opened_at IS NOT NULL
)
SELECT month, count(*) AS rows, CAST(max(delay) AS INTEGER) AS max_delay_days,
  count(*) FILTER (WHERE delay > 14) AS late_rows,
  100.0 * count(*) FILTER (WHERE delay > 14) / count(*) AS late_pct
FROM r GROUP BY month

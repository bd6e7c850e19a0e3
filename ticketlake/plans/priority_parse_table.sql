-- Each raw priority text with its derived rank, label and SLA.
SELECT b.priority,
  TRY_CAST(regexp_extract(b.priority, '^(\d)', 1) AS INTEGER) AS priority_rank,
  CASE WHEN b.priority IS NOT NULL
       THEN trim(regexp_extract(b.priority, '(?s)-(.*)$', 1)) END AS priority_label,
  s.sla_seconds AS sla_s,
  b.rows
FROM (SELECT priority, count(*) AS rows FROM incident_extract GROUP BY priority) b
LEFT JOIN sla_policy s
  ON s.priority_rank = TRY_CAST(regexp_extract(b.priority, '^(\d)', 1) AS INTEGER)

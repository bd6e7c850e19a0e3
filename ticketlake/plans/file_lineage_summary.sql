-- Per landed extract file: rows, tickets, opening range and landing facts.
SELECT b.source_file, b.rows, b.tickets, b.first_opened_at, b.last_opened_at, l.landed_at,
  CASE WHEN l.file_name IS NOT NULL THEN l.committed_at IS NOT NULL END AS committed
FROM (
  SELECT source_file, count(*) AS rows, count(DISTINCT incident_id) AS tickets,
    min(p_opened_at) AS first_opened_at, max(p_opened_at) AS last_opened_at
  FROM parsed_extract GROUP BY source_file
) b LEFT JOIN landed_files l ON l.file_name = b.source_file

-- Repeated ticket numbers: rows, files, distinct versions ignoring the file.
WITH v AS (
  SELECT incident_id, count(*) AS versions FROM (
    SELECT DISTINCT incident_id, priority, product, category, subcategory, team, config_item,
      opened_at, resolved_at, closed_at, duration_s, close_code, summary, solution, opened_by,
      parent_id, status, kpi_token, breach_token, urgency
    FROM incident_extract) GROUP BY incident_id
)
SELECT r.incident_id, r.rows, r.files, v.versions, v.versions = 1 AS identical
FROM (SELECT incident_id, count(*) AS rows, count(DISTINCT source_file) AS files
      FROM incident_extract GROUP BY incident_id HAVING count(*) > 1) r
JOIN v USING (incident_id)

-- Per parent ticket: child rows, distinct children, parent present.
SELECT p.parent_id, count(*) AS children, count(DISTINCT p.incident_id) AS distinct_children,
  p.parent_id IN (SELECT incident_id FROM incident_extract) AS parent_found
FROM incident_extract p WHERE p.parent_id IS NOT NULL GROUP BY p.parent_id

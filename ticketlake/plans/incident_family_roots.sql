-- Each ticket's top-most existing ancestor and depth; NULL when the chain loops.
WITH RECURSIVE ids AS (SELECT DISTINCT incident_id FROM incident_extract),
link AS (
  SELECT incident_id, parent FROM (
    SELECT incident_id, min(parent_id) AS parent FROM incident_extract
    WHERE parent_id IS NOT NULL GROUP BY incident_id)
  WHERE parent IN (SELECT incident_id FROM ids)
),
walk(id, cur, depth) AS (
  SELECT incident_id, incident_id, 0 FROM ids
  UNION ALL
  SELECT w.id, k.parent, w.depth + 1 FROM walk w JOIN link k ON k.incident_id = w.cur
  WHERE w.depth < 300
),
last AS (SELECT id, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY id)
SELECT id AS incident_id,
  CASE WHEN depth < 300 THEN cur END AS root_id,
  CASE WHEN depth < 300 THEN CAST(depth AS INTEGER) END AS depth
FROM last

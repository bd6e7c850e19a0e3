-- Distinct values per dimension-forming column, NULL counted once.
SELECT 'product' AS column_name, count(DISTINCT product) + max(CASE WHEN product IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM incident_extract
UNION ALL SELECT 'category', count(DISTINCT category) + max(CASE WHEN category IS NULL THEN 1 ELSE 0 END) FROM incident_extract
UNION ALL SELECT 'subcategory', count(DISTINCT subcategory) + max(CASE WHEN subcategory IS NULL THEN 1 ELSE 0 END) FROM incident_extract
UNION ALL SELECT 'team', count(DISTINCT team) + max(CASE WHEN team IS NULL THEN 1 ELSE 0 END) FROM incident_extract
UNION ALL SELECT 'config_item', count(DISTINCT config_item) + max(CASE WHEN config_item IS NULL THEN 1 ELSE 0 END) FROM incident_extract
UNION ALL SELECT 'close_code', count(DISTINCT close_code) + max(CASE WHEN close_code IS NULL THEN 1 ELSE 0 END) FROM incident_extract

-- Rows of each input table.
SELECT 'incident_extract' AS table_name, count(*) AS rows FROM incident_extract
UNION ALL SELECT 'landed_files', count(*) FROM landed_files
UNION ALL SELECT 'workbook_cells', count(*) FROM workbook_cells
UNION ALL SELECT 'csv_exports', count(*) FROM csv_exports
UNION ALL SELECT 'sla_policy', count(*) FROM sla_policy

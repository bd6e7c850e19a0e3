-- Columns that landed files carried.  Header records of CSV exports hold no quotes, commas or line breaks in their names.
WITH carried AS (
  SELECT DISTINCT source_file AS file_name, unnest(['incident_id', 'priority', 'product', 'category', 'subcategory', 'team',
    'config_item', 'opened_at', 'resolved_at', 'closed_at', 'duration_s', 'close_code', 'summary', 'solution', 'opened_by',
    'parent_id', 'status', 'kpi_token', 'breach_token']) AS column_name FROM incident_extract
  UNION SELECT source_file, 'urgency' FROM incident_extract WHERE urgency IS NOT NULL
  UNION SELECT file_name, cell_value FROM workbook_cells WHERE sheet_name = 'incidents' AND row_num = 1
  UNION SELECT file_name, unnest(string_split(string_split(content, chr(10))[1], ',')) FROM csv_exports
), named AS (SELECT c.*, l.landed_at FROM carried c LEFT JOIN landed_files l USING (file_name) WHERE column_name <> '')
SELECT column_name, count(*) AS files, (SELECT count(DISTINCT file_name) FROM named) - count(*) AS files_without,
  arg_min(file_name, (landed_at IS NULL, coalesce(landed_at, TIMESTAMP '1970-01-01'), file_name)) AS first_file,
  min(landed_at) AS first_landed_at
FROM named GROUP BY column_name

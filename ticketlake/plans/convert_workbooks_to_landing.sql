-- Workbook data-sheet cells pivoted by header name into all-string rows.
WITH c AS (SELECT DISTINCT * FROM workbook_cells WHERE sheet_name = 'incidents'),
h AS (SELECT file_name, col_num, cell_value AS name FROM c WHERE row_num = 1),
d AS (
  SELECT c.file_name, c.row_num, h.name,
    CASE WHEN c.cell_type = 'd'
         THEN strftime(TIMESTAMP '1899-12-30 00:00:00'
              + to_seconds(CAST(round(CAST(c.cell_value AS DECIMAL(38, 12)) * 86400) AS BIGINT)),
              '%Y-%m-%d %H:%M:%S')
         ELSE c.cell_value END AS v
  FROM c LEFT JOIN h USING (file_name, col_num)
  WHERE c.row_num > 1
)
SELECT
  max(v) FILTER (WHERE name = 'incident_id') AS incident_id,
  max(v) FILTER (WHERE name = 'priority') AS priority,
  max(v) FILTER (WHERE name = 'product') AS product,
  max(v) FILTER (WHERE name = 'category') AS category,
  max(v) FILTER (WHERE name = 'subcategory') AS subcategory,
  max(v) FILTER (WHERE name = 'team') AS team,
  max(v) FILTER (WHERE name = 'config_item') AS config_item,
  max(v) FILTER (WHERE name = 'opened_at') AS opened_at,
  max(v) FILTER (WHERE name = 'resolved_at') AS resolved_at,
  max(v) FILTER (WHERE name = 'closed_at') AS closed_at,
  max(v) FILTER (WHERE name = 'duration_s') AS duration_s,
  max(v) FILTER (WHERE name = 'close_code') AS close_code,
  max(v) FILTER (WHERE name = 'summary') AS summary,
  max(v) FILTER (WHERE name = 'solution') AS solution,
  max(v) FILTER (WHERE name = 'opened_by') AS opened_by,
  max(v) FILTER (WHERE name = 'parent_id') AS parent_id,
  max(v) FILTER (WHERE name = 'status') AS status,
  max(v) FILTER (WHERE name = 'kpi_token') AS kpi_token,
  max(v) FILTER (WHERE name = 'breach_token') AS breach_token,
  max(v) FILTER (WHERE name = 'urgency') AS urgency,
  file_name AS source_file
FROM d GROUP BY file_name, row_num

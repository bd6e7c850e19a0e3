-- Per workbook header: missing and extra columns, order kept.
WITH h AS (
  SELECT file_name, list(cell_value ORDER BY col_num) AS names
  FROM (SELECT DISTINCT file_name, col_num, cell_value FROM workbook_cells
        WHERE sheet_name = 'incidents' AND row_num = 1)
  GROUP BY file_name
),
e AS (SELECT ['incident_id', 'priority', 'product', 'category', 'subcategory', 'team', 'config_item', 'opened_at', 'resolved_at', 'closed_at', 'duration_s', 'close_code', 'summary', 'solution', 'opened_by', 'parent_id', 'status', 'kpi_token', 'breach_token'] AS exp)
SELECT file_name, CAST(len(names) AS INTEGER) AS header_columns,
  list_filter(exp, lambda x: NOT list_contains(names, x)) AS missing_columns,
  list_sort(list_filter(names, lambda x: NOT list_contains(exp, x))) AS extra_columns,
  list_filter(names, lambda x: list_contains(exp, x)) = list_filter(exp, lambda x: list_contains(names, x)) AS in_order
FROM h, e

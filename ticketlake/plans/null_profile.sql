-- Missing percentage per column, the text nan counted as missing.
UNPIVOT (
  SELECT
    100.0 * count(*) FILTER (WHERE incident_id IS NULL OR incident_id = 'nan') / count(*) AS incident_id,
    100.0 * count(*) FILTER (WHERE priority IS NULL OR priority = 'nan') / count(*) AS priority,
    100.0 * count(*) FILTER (WHERE product IS NULL OR product = 'nan') / count(*) AS product,
    100.0 * count(*) FILTER (WHERE category IS NULL OR category = 'nan') / count(*) AS category,
    100.0 * count(*) FILTER (WHERE subcategory IS NULL OR subcategory = 'nan') / count(*) AS subcategory,
    100.0 * count(*) FILTER (WHERE team IS NULL OR team = 'nan') / count(*) AS team,
    100.0 * count(*) FILTER (WHERE config_item IS NULL OR config_item = 'nan') / count(*) AS config_item,
    100.0 * count(*) FILTER (WHERE opened_at IS NULL OR opened_at = 'nan') / count(*) AS opened_at,
    100.0 * count(*) FILTER (WHERE resolved_at IS NULL OR resolved_at = 'nan') / count(*) AS resolved_at,
    100.0 * count(*) FILTER (WHERE closed_at IS NULL OR closed_at = 'nan') / count(*) AS closed_at,
    100.0 * count(*) FILTER (WHERE duration_s IS NULL OR duration_s = 'nan') / count(*) AS duration_s,
    100.0 * count(*) FILTER (WHERE close_code IS NULL OR close_code = 'nan') / count(*) AS close_code,
    100.0 * count(*) FILTER (WHERE summary IS NULL OR summary = 'nan') / count(*) AS summary,
    100.0 * count(*) FILTER (WHERE solution IS NULL OR solution = 'nan') / count(*) AS solution,
    100.0 * count(*) FILTER (WHERE opened_by IS NULL OR opened_by = 'nan') / count(*) AS opened_by,
    100.0 * count(*) FILTER (WHERE parent_id IS NULL OR parent_id = 'nan') / count(*) AS parent_id,
    100.0 * count(*) FILTER (WHERE status IS NULL OR status = 'nan') / count(*) AS status,
    100.0 * count(*) FILTER (WHERE kpi_token IS NULL OR kpi_token = 'nan') / count(*) AS kpi_token,
    100.0 * count(*) FILTER (WHERE breach_token IS NULL OR breach_token = 'nan') / count(*) AS breach_token,
    100.0 * count(*) FILTER (WHERE urgency IS NULL OR urgency = 'nan') / count(*) AS urgency,
    100.0 * count(*) FILTER (WHERE source_file IS NULL OR source_file = 'nan') / count(*) AS source_file
  FROM incident_extract
) ON COLUMNS(*) INTO NAME column_name VALUE missing_pct

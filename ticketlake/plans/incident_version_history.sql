-- Successive versions of each ticket: one row per file, repeated states dropped.
WITH per_file AS (
  SELECT b.*, l.landed_at FROM incident_extract b LEFT JOIN landed_files l ON l.file_name = b.source_file
  QUALIFY row_number() OVER (PARTITION BY b.incident_id, b.source_file ORDER BY b.closed_at DESC NULLS LAST,
    b.priority NULLS FIRST, b.product NULLS FIRST, b.category NULLS FIRST, b.subcategory NULLS FIRST, b.team NULLS FIRST,
    b.config_item NULLS FIRST, b.opened_at NULLS FIRST, b.resolved_at NULLS FIRST, b.duration_s NULLS FIRST,
    b.close_code NULLS FIRST, b.summary NULLS FIRST, b.solution NULLS FIRST, b.opened_by NULLS FIRST, b.parent_id NULLS FIRST,
    b.status NULLS FIRST, b.kpi_token NULLS FIRST, b.breach_token NULLS FIRST, b.urgency NULLS FIRST) = 1
), compared AS (
  SELECT *, lag(source_file) OVER w IS NULL AS first_version, list_filter([
    CASE WHEN priority IS DISTINCT FROM lag(priority) OVER w THEN 'priority' END,
    CASE WHEN product IS DISTINCT FROM lag(product) OVER w THEN 'product' END,
    CASE WHEN category IS DISTINCT FROM lag(category) OVER w THEN 'category' END,
    CASE WHEN subcategory IS DISTINCT FROM lag(subcategory) OVER w THEN 'subcategory' END,
    CASE WHEN team IS DISTINCT FROM lag(team) OVER w THEN 'team' END,
    CASE WHEN config_item IS DISTINCT FROM lag(config_item) OVER w THEN 'config_item' END,
    CASE WHEN opened_at IS DISTINCT FROM lag(opened_at) OVER w THEN 'opened_at' END,
    CASE WHEN resolved_at IS DISTINCT FROM lag(resolved_at) OVER w THEN 'resolved_at' END,
    CASE WHEN closed_at IS DISTINCT FROM lag(closed_at) OVER w THEN 'closed_at' END,
    CASE WHEN duration_s IS DISTINCT FROM lag(duration_s) OVER w THEN 'duration_s' END,
    CASE WHEN close_code IS DISTINCT FROM lag(close_code) OVER w THEN 'close_code' END,
    CASE WHEN summary IS DISTINCT FROM lag(summary) OVER w THEN 'summary' END,
    CASE WHEN solution IS DISTINCT FROM lag(solution) OVER w THEN 'solution' END,
    CASE WHEN opened_by IS DISTINCT FROM lag(opened_by) OVER w THEN 'opened_by' END,
    CASE WHEN parent_id IS DISTINCT FROM lag(parent_id) OVER w THEN 'parent_id' END,
    CASE WHEN status IS DISTINCT FROM lag(status) OVER w THEN 'status' END,
    CASE WHEN kpi_token IS DISTINCT FROM lag(kpi_token) OVER w THEN 'kpi_token' END,
    CASE WHEN breach_token IS DISTINCT FROM lag(breach_token) OVER w THEN 'breach_token' END,
    CASE WHEN urgency IS DISTINCT FROM lag(urgency) OVER w THEN 'urgency' END], lambda c: c IS NOT NULL) AS changed
  FROM per_file WINDOW w AS (PARTITION BY incident_id ORDER BY landed_at NULLS FIRST, source_file)
)
SELECT * EXCLUDE (landed_at, first_version, changed),
  CAST(row_number() OVER w AS INTEGER) AS version_no, landed_at AS valid_from, lead(landed_at) OVER w AS valid_to,
  CASE WHEN first_version THEN CAST([] AS VARCHAR[]) ELSE changed END AS changed_columns
FROM compared WHERE first_version OR len(changed) > 0
WINDOW w AS (PARTITION BY incident_id ORDER BY landed_at NULLS FIRST, source_file)

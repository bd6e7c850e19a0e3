-- The latest landed version of each incident.
SELECT * EXCLUDE (rn) FROM (
  SELECT b.*, l.landed_at,
    row_number() OVER (PARTITION BY b.incident_id
                       ORDER BY l.landed_at DESC NULLS LAST, b.source_file DESC,
                                b.closed_at DESC NULLS LAST,
                                b.priority NULLS FIRST, b.product NULLS FIRST, b.category NULLS FIRST, b.subcategory NULLS FIRST,
                                b.team NULLS FIRST, b.config_item NULLS FIRST, b.opened_at NULLS FIRST, b.resolved_at NULLS FIRST,
                                b.closed_at NULLS FIRST, b.duration_s NULLS FIRST, b.close_code NULLS FIRST, b.summary NULLS FIRST,
                                b.solution NULLS FIRST, b.opened_by NULLS FIRST, b.parent_id NULLS FIRST, b.status NULLS FIRST,
                                b.kpi_token NULLS FIRST, b.breach_token NULLS FIRST, b.urgency NULLS FIRST) AS rn
  FROM incident_extract b LEFT JOIN landed_files l ON l.file_name = b.source_file
) WHERE rn = 1

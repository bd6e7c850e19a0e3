-- Rows breaking a clean-layer parse rule, with the broken rules in order.
SELECT incident_id, source_file, reasons FROM (
  SELECT incident_id, source_file, list_filter([
    CASE WHEN NOT coalesce(regexp_matches(priority, '^[1-5]'), false) THEN 'priority' END,
    CASE WHEN opened_at IS NOT NULL AND p_opened_at IS NULL THEN 'opened_at' END,
    CASE WHEN resolved_at IS NOT NULL AND p_resolved_at IS NULL THEN 'resolved_at' END,
    CASE WHEN closed_at IS NOT NULL AND p_closed_at IS NULL THEN 'closed_at' END,
    CASE WHEN p_duration_s IS NULL THEN 'duration_s' END,
    CASE WHEN NOT coalesce(kpi_token IN ('SIM', 'NAO'), false) THEN 'kpi_token' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM parsed_extract
) WHERE len(reasons) > 0

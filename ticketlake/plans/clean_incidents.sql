-- The clean incident table: bronze rows typed, renamed and flagged.
SELECT
  incident_id, priority_rank, priority_label, product, category, subcategory,
  team, config_item, opened_at, resolved_at, closed_at,
  CAST(opened_at AS DATE) AS opened_date,
  duration_s, sla_s, close_code, summary, solution, opened_by, has_parent,
  status, kpi_reported, kpi_eligible,
  kpi_reported <> kpi_eligible AS kpi_divergent,
  kpi_breached,
  kpi_reported AND duration_s > CAST(sla_s AS BIGINT) * 10 AS duration_outlier
FROM (
  SELECT *,
    priority_rank IN (1, 2, 3) AND NOT has_parent AND status <> 'Sem Intervenção' AS kpi_eligible
  FROM (
    SELECT
      b.incident_id,
      TRY_CAST(regexp_extract(b.priority, '^(\d)', 1) AS INTEGER) AS priority_rank,
      CASE WHEN b.priority IS NOT NULL
           THEN trim(regexp_extract(b.priority, '(?s)-(.*)$', 1)) END AS priority_label,
      coalesce(b.product, 'NAO_CLASSIFICADO') AS product,
      coalesce(b.category, 'NAO_CLASSIFICADO') AS category,
      b.subcategory, b.team, b.config_item,
      CASE WHEN regexp_matches(b.opened_at, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$')
           THEN TRY_CAST(replace(b.opened_at, 'T', ' ') AS TIMESTAMP) END AS opened_at,
      CASE WHEN regexp_matches(b.resolved_at, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$')
           THEN TRY_CAST(replace(b.resolved_at, 'T', ' ') AS TIMESTAMP) END AS resolved_at,
      CASE WHEN regexp_matches(b.closed_at, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$')
           THEN TRY_CAST(replace(b.closed_at, 'T', ' ') AS TIMESTAMP) END AS closed_at,
      TRY_CAST(trunc(TRY_CAST(b.duration_s AS DECIMAL(38, 6))) AS BIGINT) AS duration_s,
      s.sla_seconds AS sla_s,
      b.close_code, b.summary, b.solution, b.opened_by,
      b.parent_id IS NOT NULL AS has_parent,
      b.status,
      b.kpi_token = 'SIM' AS kpi_reported,
      b.breach_token = 'SIM' AS kpi_breached
    FROM incident_extract b
    LEFT JOIN sla_policy s
      ON s.priority_rank = TRY_CAST(regexp_extract(b.priority, '^(\d)', 1) AS INTEGER)
  )
)

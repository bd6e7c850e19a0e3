-- Monitoring alerts of one configuration item at most 30 minutes apart, as episodes.
WITH alerts AS (
  SELECT config_item, opened_at, kpi_reported,
    coalesce(opened_at > lag(opened_at) OVER (PARTITION BY config_item ORDER BY opened_at) + INTERVAL 30 MINUTE, true) AS starts
  FROM current_incidents
  WHERE opened_by = 'Monitoramento' AND config_item IS NOT NULL AND opened_at IS NOT NULL
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY config_item ORDER BY opened_at) AS episode FROM alerts
)
SELECT config_item, min(opened_at) AS started_at, max(opened_at) AS last_alert_at,
  count(*) AS alerts, count(*) FILTER (WHERE kpi_reported) AS kpi_alerts
FROM numbered GROUP BY config_item, episode

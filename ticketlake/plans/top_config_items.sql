-- The twenty configuration items with most incidents.
SELECT CAST(row_number() OVER (ORDER BY rows DESC, config_item) AS INTEGER) AS rank, *
FROM (
  SELECT config_item, count(*) AS rows, count(*) FILTER (WHERE kpi_reported) AS kpi_rows,
    count(*) FILTER (WHERE opened_by = 'Monitoramento') AS monitoring_rows
  FROM clean_incidents WHERE config_item IS NOT NULL GROUP BY config_item
)
QUALIFY rank <= 20

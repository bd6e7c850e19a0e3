-- Mean KPI incidents per calendar day of each weekday.
WITH d AS (SELECT weekday, weekday_name, count(*) AS days FROM calendar GROUP BY ALL),
k AS (SELECT c.weekday, count(*) AS kpi_rows FROM kpi_incidents i JOIN calendar c USING (opened_date) GROUP BY 1)
SELECT d.weekday, d.weekday_name, d.days, CAST(coalesce(k.kpi_rows, 0) AS BIGINT) AS kpi_rows,
  coalesce(k.kpi_rows, 0) / d.days AS mean_per_day
FROM d LEFT JOIN k USING (weekday)

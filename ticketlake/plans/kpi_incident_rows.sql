-- Clean rows the source reports as counted in the KPI.
SELECT * FROM clean_incidents WHERE kpi_reported

-- Sparse KPI counts per opening day and product.
SELECT opened_date, product, count(*) AS incidents FROM kpi_incidents GROUP BY ALL

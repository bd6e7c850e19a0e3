-- Clean rows per opening day missing from or outside the calendar.
SELECT opened_date, count(*) AS rows, count(*) FILTER (WHERE kpi_reported) AS kpi_rows
FROM clean_incidents
WHERE opened_date IS NULL OR opened_date NOT BETWEEN DATE '2023-01-02' AND DATE '2025-12-31'
GROUP BY opened_date

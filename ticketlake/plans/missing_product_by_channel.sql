-- Rows and rows without product per opening channel.
SELECT opened_by, count(*) AS total, count(*) FILTER (WHERE product IS NULL) AS product_missing
FROM incident_extract GROUP BY opened_by

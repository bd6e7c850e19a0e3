-- Distinct categories numbered in ascending code-point order.
SELECT CAST(row_number() OVER (ORDER BY category) AS INTEGER) AS category_key, category
FROM (SELECT DISTINCT category FROM clean_incidents)

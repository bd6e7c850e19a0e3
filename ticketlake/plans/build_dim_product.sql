-- Distinct products numbered in ascending code-point order.
SELECT CAST(row_number() OVER (ORDER BY product) AS INTEGER) AS product_key, product
FROM (SELECT DISTINCT product FROM clean_incidents)

-- Ticket numbers with two or more rows, and the rows beyond the first.
SELECT count(*) AS duplicate_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows
FROM (SELECT incident_id, count(*) AS n FROM incident_extract GROUP BY incident_id HAVING count(*) > 1)

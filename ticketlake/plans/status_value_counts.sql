-- Raw status values by frequency.
SELECT status, count(*) AS rows FROM incident_extract GROUP BY status

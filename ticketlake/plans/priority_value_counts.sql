-- Raw priority values by frequency.
SELECT priority, count(*) AS rows FROM incident_extract GROUP BY priority

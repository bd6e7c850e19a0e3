-- Close codes per team.
SELECT team, close_code, count(*) AS rows FROM incident_extract GROUP BY ALL

-- Distinct teams numbered in ascending order, NULL first.
SELECT CAST(row_number() OVER (ORDER BY team NULLS FIRST) AS INTEGER) AS team_key, team
FROM (SELECT DISTINCT team FROM clean_incidents)

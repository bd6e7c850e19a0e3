-- Duration statistics and outliers per priority rank.
SELECT priority_rank, count(*) AS rows, count(duration_s) AS known, min(duration_s) AS min_s,
  max(duration_s) AS max_s, avg(duration_s) AS mean_s, max(sla_s) AS sla_s,
  count(*) FILTER (WHERE duration_outlier) AS outliers
FROM clean_incidents GROUP BY priority_rank

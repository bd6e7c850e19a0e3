-- Share of each team's incidents without a product.
SELECT team, count(*) AS rows, count(*) FILTER (WHERE product = 'NAO_CLASSIFICADO') AS unclassified,
  100.0 * count(*) FILTER (WHERE product = 'NAO_CLASSIFICADO') / count(*) AS unclassified_pct
FROM clean_incidents GROUP BY team

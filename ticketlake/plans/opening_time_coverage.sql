-- First and last parsed opening time.
SELECT min(opened_at) AS first_opened_at, max(opened_at) AS last_opened_at,
  count(opened_at) AS parsed_rows, count(*) FILTER (WHERE opened_at IS NULL) AS unparsed_rows
FROM clean_incidents

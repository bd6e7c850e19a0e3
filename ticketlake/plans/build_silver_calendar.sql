-- The calendar of the daily series.
SELECT * FROM calendar

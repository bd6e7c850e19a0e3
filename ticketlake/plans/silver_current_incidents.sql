-- The clean table over the latest version of each ticket.
SELECT * FROM current_incidents

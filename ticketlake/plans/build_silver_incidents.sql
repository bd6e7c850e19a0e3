-- Every bronze row typed and flagged.
SELECT * FROM clean_incidents

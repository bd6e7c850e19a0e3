-- Distinct priority rank, label and SLA triples.
SELECT DISTINCT priority_rank, priority_label, sla_s FROM clean_incidents

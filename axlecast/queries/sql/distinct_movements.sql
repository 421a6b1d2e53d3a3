-- Enriched movement reports, whenever they arrived.
SELECT * EXCLUDE (first_seq) FROM $enrich_movements

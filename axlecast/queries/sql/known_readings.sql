-- Usable readings that have a value.
SELECT * FROM $usable_readings WHERE ost_prob IS NOT NULL

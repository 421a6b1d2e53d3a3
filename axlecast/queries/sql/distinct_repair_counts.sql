-- Distinct unplanned repairs on any day of a month.
SELECT wagnum, month, repair_count FROM $running_repair_counts

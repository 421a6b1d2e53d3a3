-- The wagon-days with more than one panel row.
SELECT * FROM $panel_rows_per_day WHERE panel_rows > 1

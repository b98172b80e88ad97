SELECT * EXCLUDE (month, is_current) FROM flat_rows_by_month WHERE is_current

-- Total cells of the latest year that has any.
SELECT town_key, units, staff FROM stage_employment_cells WHERE class_code = 'TOTAL' QUALIFY year = max(year) OVER ()

-- The sites of the current month.
FROM all_sites WHERE is_current

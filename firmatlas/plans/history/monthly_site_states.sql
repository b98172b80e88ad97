-- Each id's winning row in each month.
SELECT site_id, month, status_key, town_key, activity_key
FROM all_sites
WHERE site_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id, month ORDER BY status_key DESC, town_key DESC, activity_key DESC) = 1

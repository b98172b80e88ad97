-- The 14 monthly checks, graded for every month.
WITH failing(month, check_name) AS (
    SELECT month, unnest([
        if(site_id IS NULL, 'id_missing', NULL), if(length(site_id) <> 14, 'id_length', NULL),
        if(status NOT IN (1, 2, 3, 4, 8), 'status_unknown', NULL),
        if(length(primary_code) <> 7, 'activity_length', NULL),
        if(length(town_code) <> 4, 'town_length', NULL), if(age < 0 OR age > 200, 'age_range', NULL),
        if(year(start_date) < 1900, 'start_before_1900', NULL), if(start_date > as_of, 'start_future', NULL),
        if(status_date > as_of, 'status_date_future', NULL), if(status_date < start_date, 'status_before_start', NULL),
        if(in_mei AND NOT in_simples, 'mei_without_simples', NULL)]) FROM all_sites
    UNION ALL SELECT month, 'id_repeated' FROM all_sites GROUP BY month, site_id HAVING count(site_id) > 1
    UNION ALL SELECT month, 'size_unknown' FROM stage_companies WHERE size_code NOT IN (0, 1, 3, 5)
    UNION ALL SELECT month, 'root_repeated' FROM stage_companies WHERE source_rows > 1
), limits(check_name, tolerated) AS (
    SELECT unnest(['id_missing', 'id_length', 'id_repeated', 'status_unknown', 'size_unknown', 'activity_length',
                   'town_length']), 0
    UNION ALL SELECT unnest(['root_repeated', 'age_range']), 100
    UNION ALL SELECT unnest(['start_before_1900', 'start_future', 'status_date_future', 'status_before_start',
                             'mei_without_simples']), NULL
)
SELECT m.month, m.is_current, m.last_loaded, l.check_name, count(f.month) AS failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN failures > tolerated THEN 'error' ELSE 'warn' END AS status
FROM months m JOIN limits l ON true LEFT JOIN failing f ON f.month = m.month AND f.check_name = l.check_name
GROUP BY m.month, m.is_current, m.last_loaded, l.check_name, tolerated

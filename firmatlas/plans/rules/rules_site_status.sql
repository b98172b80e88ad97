WITH cases(rule, breakdown, offends) AS (
    SELECT 'RN-10', status_label, if(is_active, reason_code <> '00', reason_code IS NULL OR reason_code = '00')
    FROM current_sites
    UNION ALL SELECT 'RN-11', status_label, status_date IS NULL FROM current_sites WHERE NOT is_active
    UNION ALL SELECT 'RN-12', status_label, status_date < start_date AS early FROM current_sites WHERE early IS NOT NULL
    UNION ALL SELECT 'RN-15', status_label, (special_status IS NULL)::INT + (special_date IS NULL)::INT = 1
              FROM current_sites
)
SELECT rule, breakdown, count(*) AS evaluated, @count(offends) AS violations FROM cases GROUP BY ALL

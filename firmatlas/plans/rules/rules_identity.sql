WITH cases(rule, breakdown, offends) AS (
    SELECT 'RN-17', status_label, site_id IN (SELECT site_id FROM check_site_ids) FROM current_sites
    UNION ALL SELECT 'RN-18', status_label, NOT has_company FROM current_sites
    UNION ALL SELECT 'RN-19', status_label, NOT EXISTS (
                  FROM list_entries e WHERE list = 'municipios' AND e.month = s.month AND e.code = s.town_code
              ) FROM current_sites s
    UNION ALL SELECT 'RN-20', coalesce(form_code, 'none'),
    if(form_code LIKE '1%', public_body IS NULL, public_body IS NOT NULL)
              FROM current_companies
    UNION ALL SELECT 'RN-21', size_label, capital < 0 FROM current_companies WHERE capital IS NOT NULL
)
SELECT rule, breakdown, count(*) AS evaluated, @count(offends) AS violations FROM cases GROUP BY ALL

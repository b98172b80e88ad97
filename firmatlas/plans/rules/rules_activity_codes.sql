WITH listed AS (
    SELECT code FROM list_entries JOIN months USING (month) WHERE is_current AND list = 'cnaes'
), occurrences AS (
    SELECT status_label, primary_code, unnest(secondary_codes) AS code FROM current_sites
), cases(rule, breakdown, offends) AS (
    SELECT 'RN-01', status_label, primary_code IS NULL OR primary_code NOT IN (FROM listed) FROM current_sites
    UNION ALL SELECT 'RN-02', status_label, code NOT IN (FROM listed) FROM occurrences
    UNION ALL SELECT 'RN-03', status_label, code = primary_code FROM occurrences
    UNION ALL SELECT 'RN-04', status_label, list_unique(secondary_codes) < len(secondary_codes)
              FROM current_sites WHERE len(secondary_codes) > 0
)
SELECT rule, breakdown, count(*) AS evaluated, @count(offends) AS violations FROM cases GROUP BY ALL

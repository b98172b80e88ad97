WITH per_root AS (
    SELECT root, count(*) AS n, @count(status <> 8) AS open, @count(status IS NULL) AS unknown FROM current_sites
    GROUP BY root
), mei AS (
    FROM stage_tax_regime LEFT JOIN per_root USING (root) LEFT JOIN current_companies USING (root) WHERE in_mei
), cases(rule, breakdown, offends) AS (
    SELECT 'RN-05', CASE WHEN n IS NULL THEN 'none' WHEN n = 1 THEN 'one' WHEN open > 1 THEN 'several_open'
                         WHEN open + unknown > 1 THEN 'indeterminate' ELSE 'at_most_one_open' END AS band,
           band = 'several_open' FROM mei
    UNION ALL SELECT 'RN-06', 'all', NOT coalesce(in_simples, false) FROM mei
    UNION ALL SELECT 'RN-07', size_label, size_label <> 'MICRO' FROM mei WHERE source_rows > 0
    UNION ALL SELECT 'RN-08', coalesce(form_code, 'none') AS form, form <> '2135' FROM mei WHERE source_rows > 0
    UNION ALL SELECT 'RN-29', coalesce(form_code, 'none'),
                     regexp_full_match(form_code, '2038|2046|2054|2062|2070|2089|2097|2127|2232|2240|2259|2267|2321')
              FROM mei WHERE source_rows > 0
)
SELECT rule, breakdown, count(*) AS evaluated, @count(offends) AS violations FROM cases GROUP BY ALL

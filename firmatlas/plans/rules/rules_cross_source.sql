WITH counted AS (
    SELECT town_key, class_code, units FROM stage_employment_cells
    WHERE class_code <> 'TOTAL' AND units > 0 AND year = (
        SELECT max(year) FROM published_values
        WHERE source = 'cempre' AND variable = '706' AND category <> '117897'
            AND regexp_matches(heading, '^\d\d\.\d\d-\d ')
    )
), registered AS (
    SELECT town_key, class_code, @count(NOT in_mei) AS not_mei FROM current_sites WHERE is_active GROUP BY ALL
), pairs AS (
    SELECT state, coalesce(units, 0) AS u, coalesce(not_mei, 0) AS a
    FROM counted FULL JOIN registered USING (town_key, class_code) JOIN towns USING (town_key)
    WHERE class_code IN (SELECT class_code FROM activities)
)
SELECT 'RN-30' AS rule,
       state || ':' || CASE WHEN a = 0 THEN 'no_active' WHEN u = 0 THEN 'no_unit' WHEN u / a < 0.5 THEN 'low'
                            WHEN u / a <= 2 THEN 'even' ELSE 'high' END AS breakdown,
       count(*) AS evaluated, @count(u >= 3 AND a = 0) AS violations
FROM pairs
GROUP BY ALL

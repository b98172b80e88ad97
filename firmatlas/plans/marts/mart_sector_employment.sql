WITH latest AS (
    FROM stage_employment_cells WHERE class_code <> 'TOTAL' QUALIFY year = max(year) OVER ()
), registered AS (
    SELECT town_key, class_code, count(*) AS all_sizes, @count(NOT in_mei) AS not_mei
    FROM current_sites WHERE is_active AND activity_key <> -1 GROUP BY ALL
)
SELECT town_key, class_code, coalesce(listed_name, class_name) AS class_name, units, staff, salaried, wages,
       coalesce(suppressed, false) AS suppressed, coalesce(all_sizes, 0) AS actives,
       coalesce(not_mei, 0) AS actives_without_mei,
       if(units > 0 AND NOT latest.suppressed, @rounded_ratio(staff, units, 2), NULL) AS staff_per_unit,
       @rounded_ratio(units, all_sizes, 4) AS units_per_active
FROM latest FULL JOIN registered USING (town_key, class_code)
LEFT JOIN (SELECT class_code, min(class_name) AS listed_name FROM activities GROUP BY ALL) USING (class_code)
WHERE (units > 0 OR all_sizes > 0) AND town_key IN (SELECT town_key FROM towns)

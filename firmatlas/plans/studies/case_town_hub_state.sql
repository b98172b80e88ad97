WITH figures AS (
    SELECT t.town_key, state, mean_income, residents, t.actives,
           total.town_key IS NOT NULL AS covered,
           if(covered, coalesce(e.units, 0), e.units) AS units,
           if(covered AND e.town_key IS NULL, 0, e.staff) AS staff,
           if(covered AND e.town_key IS NULL, false, e.suppressed) AS suppressed
    FROM case_towns t LEFT JOIN incomes i ON i.town_key = t.town_key
    LEFT JOIN employment_totals total ON total.town_key = t.town_key
    LEFT JOIN mart_sector_employment e ON e.town_key = t.town_key AND e.class_code = '47415'
)
SELECT 'town' AS scope, town_key, state, mean_income, actives, units, staff, suppressed FROM figures
WHERE town_key = 6604806
UNION ALL
SELECT 'hub', town_key, state, mean_income, actives, units, staff, suppressed
FROM figures WHERE town_key = (SELECT hub_key FROM hubs WHERE town_key = 6604806)
UNION ALL
SELECT 'state', NULL, state, @rounded_ratio(sum(mean_income * residents), sum(residents), 2)::DECIMAL(12,2),
       sum(actives)::BIGINT, sum(units)::BIGINT, sum(staff)::BIGINT, @count(suppressed) > 0
FROM figures WHERE state = (SELECT state FROM towns WHERE town_key = 6604806) GROUP BY state

WITH sums(check_name, town_key, detail, components, total) AS (
    SELECT 'employment', town_key, year::TEXT, (sum(units) FILTER (WHERE class_code <> 'TOTAL'))::DOUBLE,
           (sum(units) FILTER (WHERE class_code = 'TOTAL'))::DOUBLE
    FROM stage_employment_cells GROUP BY town_key, year HAVING bool_or(class_code <> 'TOTAL')
    UNION ALL
    SELECT 'shopping', origin_key, if(theme = 'moveis_eletro', 'q2', 'q1'), round(sum(share), 6), 100
    FROM bridge_shopping GROUP BY origin_key, theme
    UNION ALL
    SELECT 'gdp', town_key, year::TEXT, value_added + net_taxes, gdp FROM town_years WHERE town_key IS NOT NULL
)
SELECT *, CASE WHEN check_name = 'employment' THEN if(total IS NULL OR total < components, 'error', NULL)
               WHEN check_name = 'shopping' THEN if(components NOT BETWEEN 99 AND 101, 'warn', NULL)
               WHEN abs(components - total) > greatest(1, 0.01 * abs(total)) THEN 'error'
               WHEN abs(components - total) > greatest(1000, 0.0001 * abs(total)) THEN 'warn' END AS severity
FROM sums
WHERE severity IS NOT NULL

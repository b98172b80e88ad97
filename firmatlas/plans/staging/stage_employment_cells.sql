SELECT town_key, year, if(category = '117897', 'TOTAL', heading[1:2] || heading[4:5] || heading[7]) AS class_code,
       min(if(category = '117897', NULL, @clean(heading[8:]))) AS class_name,
       max(@int(value, BIGINT)) FILTER (WHERE variable = '706') AS units,
       max(@int(value, BIGINT)) FILTER (WHERE variable = '707') AS staff,
       max(@int(value, BIGINT)) FILTER (WHERE variable = '708') AS salaried,
       max(@number(value, DECIMAL(18,3))) FILTER (WHERE variable = '662') AS wages,
       @count(value = 'X') > 0 AS suppressed
FROM published_values
WHERE source = 'cempre' AND (category = '117897' OR regexp_matches(heading, '^\d\d\.\d\d-\d '))
GROUP BY ALL

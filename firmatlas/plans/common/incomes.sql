-- Census income per town.
SELECT town_key,
       max(@int(value, BIGINT)) FILTER (WHERE variable = '13604') AS residents,
       max(@number(value, DECIMAL(12,2))) FILTER (WHERE variable = '13431') AS mean_income,
       max(@number(value, DECIMAL(12,2))) FILTER (WHERE variable = '13534') AS median_income
FROM published_values
WHERE source = 'renda' AND year = 2022 AND category = '6794' AND race = '95251' AND age_band = '95253'
GROUP BY town_key

SELECT state, class_code, count(*) AS towns, @count(suppressed) AS suppressed_towns, sum(units)::BIGINT AS units,
       sum(staff)::BIGINT AS staff, sum(actives)::BIGINT AS actives,
       sum(actives_without_mei)::BIGINT AS actives_without_mei,
       @count(paid) AS paid_towns,
       (1000 * sum(wages) FILTER (WHERE paid))::DOUBLE / (13 * sum(salaried) FILTER (WHERE paid)) AS monthly_wage
FROM (SELECT *, wages IS NOT NULL AND salaried > 0 AS paid FROM mart_sector_employment) JOIN towns USING (town_key)
GROUP BY ALL

-- Each town under each city that it names, with the size of that city's area.
WITH places AS (
    SELECT town_key, population, unnest([1, 2, 3, 4]) AS place,
           unnest([regiao_de_influencia_1, regiao_de_influencia_2, regiao_de_influencia_3, regiao_de_influencia_4]) AS written
    FROM survey_rows
), links AS (
    SELECT town_key, population, @clean(written) AS city, min(place) AS position
    FROM places WHERE city IS NOT NULL GROUP BY ALL
), areas AS (
    SELECT city, count(*) AS area_towns, sum(population)::BIGINT AS area_population,
           coalesce(sum(actives), 0)::BIGINT AS area_actives
    FROM links LEFT JOIN (SELECT town_key, count(*) AS actives FROM current_sites WHERE is_active GROUP BY ALL) USING (town_key)
    GROUP BY ALL
)
SELECT town_key, city, position, @clean(arranjo_populacional) AS cluster_name,
       @clean(regiao_de_influencia) AS influence_region, area_towns, area_population, area_actives
FROM survey_rows LEFT JOIN links USING (town_key) LEFT JOIN areas USING (city)

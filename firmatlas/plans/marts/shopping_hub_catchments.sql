WITH RECURSIVE links AS (
    SELECT town_key, if(hub_key IN (SELECT town_key FROM towns), hub_key, town_key) AS target
    FROM towns LEFT JOIN hubs USING (town_key)
), walks AS (
    SELECT town_key, [town_key] AS path, target FROM links
    UNION ALL
    SELECT w.town_key, list_append(path, w.target), l.target
    FROM walks w JOIN links l ON l.town_key = w.target WHERE NOT list_contains(path, w.target)
), centres AS (
    SELECT town_key, list_min(path[list_position(path, target):]) AS centre_key,
           (list_position(path, centre_key) - 1)::INT AS steps
    FROM walks WHERE list_contains(path, target)
)
SELECT town_key, centre_key, steps AS links, count(*) OVER catchment AS catchment_towns,
       (sum(population) OVER catchment)::BIGINT AS catchment_population,
       (sum(coalesce(actives, 0)) OVER catchment)::BIGINT AS catchment_actives
FROM centres JOIN towns USING (town_key)
LEFT JOIN (SELECT town_key, @count(is_active) AS actives FROM current_sites GROUP BY ALL) USING (town_key)
WINDOW catchment AS (PARTITION BY centre_key)

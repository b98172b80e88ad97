WITH RECURSIVE reached(activity_key, town_key, hops, nearest_town_key) USING KEY (activity_key, town_key) AS (
    SELECT activity_key, town_key, 0, town_key FROM mart_competition
    WHERE actives > 0 AND -1 NOT IN (activity_key, town_key)
    UNION ALL
    SELECT r.activity_key, n.neighbour_key, min(r.hops) + 1, min(r.nearest_town_key)
    FROM reached r JOIN bridge_neighbours n ON n.town_key = r.town_key
    ANTI JOIN recurring.reached seen ON seen.activity_key = r.activity_key AND seen.town_key = n.neighbour_key
    GROUP BY ALL
)
SELECT activity_key, town_key, hops, nearest_town_key
FROM (SELECT town_key, unnest((SELECT list(DISTINCT activity_key) FROM reached)) AS activity_key FROM towns)
LEFT JOIN reached USING (activity_key, town_key)

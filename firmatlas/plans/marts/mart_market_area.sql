WITH next_door AS (
    SELECT activity_key, n.town_key, sum(actives) AS n_actives, sum(inactives) AS n_inactives
    FROM bridge_neighbours n JOIN mart_competition c ON c.town_key = n.neighbour_key GROUP BY ALL
), in_metro AS (
    SELECT activity_key, member.town_key, sum(actives) AS m_actives, sum(inactives) AS m_inactives
    FROM mart_competition c JOIN towns t ON t.town_key = c.town_key JOIN towns member ON member.metro_region = t.metro_region
    GROUP BY ALL
), census AS (
    SELECT n.town_key, count(*) AS bordering, bool_or(households IS NULL) AS incomplete,
           sum(households) AS n_households, sum(area_km2) AS n_area
    FROM bridge_neighbours n JOIN towns t ON t.town_key = n.neighbour_key GROUP BY ALL
), pairs AS (
    SELECT activity_key, town_key, c.actives IS NOT NULL AS has_local, coalesce(c.actives, 0) AS own,
           coalesce(c.inactives, 0) AS inactives, coalesce(bordering, 0)::INT AS neighbours,
           coalesce(n_actives, 0)::BIGINT AS neighbour_actives, coalesce(n_inactives, 0)::BIGINT AS neighbour_inactives,
           if(metro_region IS NULL, NULL, coalesce(m_actives, 0))::BIGINT AS metro_actives,
           if(metro_region IS NULL, NULL, coalesce(m_inactives, 0))::BIGINT AS metro_inactives, hub_key, households,
           area_km2,
           if(incomplete, NULL, households + coalesce(n_households, 0)) AS all_households,
           if(incomplete, NULL, area_km2 + coalesce(n_area, 0)) AS all_area
    FROM mart_competition c
    FULL JOIN next_door USING (activity_key, town_key)
    FULL JOIN in_metro USING (activity_key, town_key)
    LEFT JOIN towns USING (town_key) LEFT JOIN census USING (town_key) LEFT JOIN hubs USING (town_key)
)
SELECT p.activity_key, p.town_key, has_local, own AS actives, p.inactives, neighbours, neighbour_actives,
       neighbour_inactives,
       metro_actives, metro_inactives, hub_key, if(hub_key IS NULL, NULL, coalesce(hub.actives, 0)) AS hub_actives,
       @rounded_ratio(1000 * own, households, 6) AS per_1000_households, @rounded_ratio(own, area_km2, 6) AS per_km2,
       @rounded_ratio(1000 * (own + neighbour_actives), all_households, 6) AS area_per_1000_households,
       @rounded_ratio(own + neighbour_actives, all_area, 6) AS area_per_km2
FROM pairs p LEFT JOIN mart_competition hub ON hub.activity_key = p.activity_key AND hub.town_key = p.hub_key
WHERE has_local OR (p.activity_key <> -1 AND (neighbour_actives > 0 OR metro_actives > 0))

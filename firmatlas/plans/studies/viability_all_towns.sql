WITH sellers AS (
    SELECT town_key AS other_key, count(*) AS suppliers
    FROM current_sites
    WHERE is_active AND list_has_any(list_append(secondary_codes, primary_code), ['2071100', '4679601', '4679699'])
    GROUP BY ALL
), reach AS (
    SELECT town_key, sum(suppliers) FILTER (WHERE distance_km <= 100) AS close_by,
           min(distance_km) AS nearest_supplier_km
    FROM town_distances JOIN sellers USING (other_key) GROUP BY ALL
)
SELECT town_key, state, actives, coalesce(next_door, 0)::BIGINT AS neighbour_actives, density,
       if(latitude IS NULL, NULL, coalesce(close_by, 0))::BIGINT AS suppliers_100km, nearest_supplier_km,
       rate_3y AS survival_3y
FROM case_towns
LEFT JOIN reach USING (town_key)
LEFT JOIN (SELECT town_key, sum(actives) AS next_door FROM case_neighbour_competitors GROUP BY ALL) USING (town_key)
LEFT JOIN (FROM activity_survival_by_state WHERE activity_key = 4741500) USING (state)

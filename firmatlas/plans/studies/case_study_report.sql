SELECT month, as_of, coalesce(c.actives, 0) AS actives, coalesce(inactives, 0) AS inactives, density, state_rank,
       rate_1y AS survival_1y, rate_3y AS survival_3y, rate_5y AS survival_5y,
       (SELECT coalesce(sum(openings), 0)::BIGINT FROM mart_dynamics
           WHERE activity_key = 4741500 AND town_key = 6604806) AS openings,
       (SELECT coalesce(sum(closures), 0)::BIGINT FROM mart_dynamics
           WHERE activity_key = 4741500 AND town_key = 6604806) AS closures,
       (SELECT count(*) FROM mart_nearby_suppliers) AS suppliers,
       (SELECT min(distance_km) FROM mart_nearby_suppliers) AS nearest_supplier_km,
       (SELECT coalesce(sum(actives), 0)::BIGINT FROM case_neighbour_competitors WHERE town_key = 6604806)
           AS neighbour_actives,
       (SELECT coalesce(t.actives, 0) FROM hubs h LEFT JOIN case_towns t ON t.town_key = h.hub_key
        WHERE h.town_key = 6604806) AS hub_actives
FROM months
LEFT JOIN mart_competition c ON c.activity_key = 4741500 AND c.town_key = 6604806
LEFT JOIN activity_survival_by_state s ON s.activity_key = 4741500 AND s.state = 'VD'
WHERE is_current

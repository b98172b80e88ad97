SELECT activity_key, town_key, neighbour_actives, metro_actives, hub_actives, area_per_1000_households
FROM mart_market_area
WHERE actives + inactives = 0

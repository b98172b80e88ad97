SELECT town_key, state, route, supplier_code, count(*) AS suppliers, min(distance_km) AS distance_km
FROM mart_nearby_suppliers
GROUP BY ALL

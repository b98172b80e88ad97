-- The rounded distance between every two towns with a centroid: the brute force that the grid search must equal.
SELECT a.town_key, b.town_key AS other_key,
       round(2 * 6371.0088 * asin(least(1, sqrt(
           sin(radians(b.latitude - a.latitude) / 2) ** 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2
       ))), 2) AS distance_km
FROM towns a JOIN towns b ON a.latitude IS NOT NULL AND b.latitude IS NOT NULL

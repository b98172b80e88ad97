-- Each origin's main destination for durable goods.
SELECT origin_key AS town_key, destination AS hub_key, durables AS hub_share
FROM trips
WHERE destination <> 0 AND durables > 0
QUALIFY row_number() OVER (PARTITION BY origin_key ORDER BY durables DESC, destination) = 1

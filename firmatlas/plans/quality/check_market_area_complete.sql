WITH served AS (
    SELECT DISTINCT activity_key, town_key FROM fact_establishments WHERE is_active AND activity_key <> -1
), own_pairs AS (
    SELECT DISTINCT activity_key, town_key, true AS is_own FROM fact_establishments
), called_for AS (
    SELECT activity_key, town_key, 'local' AS reason FROM own_pairs
    UNION SELECT activity_key, neighbour_key, 'neighbour' FROM served JOIN bridge_neighbours USING (town_key)
    UNION SELECT activity_key, member.town_key, 'metro'
          FROM served JOIN towns USING (town_key) JOIN towns member USING (metro_region)
)
SELECT if(town_key = -1, 'NI', t.state) AS state, reason, count(*) AS expected, @count(is_own IS NULL) AS gaps,
       @count(has_local IS NULL) AS missing
FROM called_for
LEFT JOIN own_pairs USING (activity_key, town_key)
LEFT JOIN mart_market_area USING (activity_key, town_key)
LEFT JOIN towns t USING (town_key)
GROUP BY ALL

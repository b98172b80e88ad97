WITH counts AS (
    SELECT activity_key, town_key, s.state, population, @count(is_active) AS actives, @count(NOT is_active) AS inactives
    FROM current_sites s LEFT JOIN towns USING (town_key) GROUP BY ALL
), dense AS (
    SELECT *, @rounded_ratio(actives * 10000, population, 2) AS density FROM counts
)
SELECT *, if(density IS NULL, NULL, 1 + (
           SELECT count(*) FROM dense o WHERE o.activity_key = d.activity_key AND o.state = d.state
                  AND o.density > d.density
       ))::INT AS state_rank
FROM dense d

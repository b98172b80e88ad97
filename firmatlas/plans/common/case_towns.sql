-- Every town with its active paint shops and their density.
SELECT towns.*, coalesce(shops, 0) AS actives, @rounded_ratio(actives * 10000, population, 2) AS density
FROM towns
LEFT JOIN (SELECT town_key, count(*) AS shops FROM current_sites WHERE is_active AND activity_key = 4741500
    GROUP BY ALL)
    USING (town_key)

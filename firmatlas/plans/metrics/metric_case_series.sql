WITH series AS (
    SELECT month, town_key, size_label, count(*) AS sites, @count(is_active) AS actives,
           coalesce(sum(age), 0)::DOUBLE / nullif(actives, 0) AS mean_age
    FROM all_sites WHERE activity_key = 4741500 AND state = 'VD' GROUP BY month, town_key, size_label
)
SELECT series.*, hub_key, hub_share, tier, mean_income
FROM series JOIN towns USING (town_key) LEFT JOIN hubs USING (town_key) LEFT JOIN incomes USING (town_key)

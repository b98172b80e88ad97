SELECT state, count(*) AS towns, sum(population)::BIGINT AS population,
       sum(mean_income * residents)::DOUBLE / nullif(sum(if(mean_income IS NULL, 0, residents)), 0) AS mean_income,
       coalesce(sum(actives), 0)::BIGINT AS actives
FROM towns LEFT JOIN incomes USING (town_key)
LEFT JOIN (SELECT town_key, @count(is_active) AS actives FROM current_sites GROUP BY ALL) USING (town_key)
GROUP BY state

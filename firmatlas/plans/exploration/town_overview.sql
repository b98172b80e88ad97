SELECT town_key, town_name, state, towns.tier, population, gdp_per_capita, mean_income,
       if(mean_income IS NULL, NULL, rank() OVER (PARTITION BY state ORDER BY mean_income DESC NULLS LAST))::INT
           AS income_rank,
       units, staff, coalesce(actives, 0) AS actives
FROM towns JOIN town_profile USING (town_key)
LEFT JOIN (SELECT town_key, @count(is_active) AS actives FROM current_sites GROUP BY ALL) USING (town_key)

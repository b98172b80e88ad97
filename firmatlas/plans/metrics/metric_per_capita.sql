SELECT month, state, section, actives, population, households,
       @ratio(actives * 10000, population) AS per_10k_people, @ratio(actives * 1000, households) AS per_1000_households
FROM (SELECT month, state, section, @count(is_active) AS actives FROM all_sites GROUP BY ALL)
LEFT JOIN (SELECT state, sum(population)::BIGINT AS population, sum(households)::BIGINT AS households FROM towns
    GROUP BY ALL)
    USING (state)

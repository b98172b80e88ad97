SELECT coalesce(tier, 'unclassified') AS tier, count(*) AS towns, @count(actives > 0) AS towns_with_active,
       sum(actives)::BIGINT AS actives, sum(population)::BIGINT AS population,
       @rounded_ratio(10000 * sum(actives), sum(population), 2) AS density
FROM case_towns
GROUP BY 1

SELECT state, town_name, status_label, size_label, count(*) AS strata, sum(sites)::BIGINT AS sites,
       avg(mean_age) AS mean_of_means,
       sum(mean_age * sites) / nullif(sum(if(mean_age IS NULL, 0, sites)), 0) AS weighted_age
FROM flat_aggregate
WHERE primary_code = '4741500'
GROUP BY ALL

SELECT month, town_key, activity_key, size_key, status_key, in_mei, (replace(month, '-', '') || '01')::INT AS month_key,
       count(*) AS sites, @count(is_active) AS actives, @count(is_head_office) AS head_offices,
       coalesce(sum(age), 0)::DOUBLE AS age_sum,
       coalesce(sum(capital) FILTER (WHERE is_head_office), 0)::DECIMAL(28,2) AS capital
FROM all_sites
GROUP BY ALL

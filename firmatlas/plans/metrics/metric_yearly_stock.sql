SELECT month[:4]::INT AS year, state, section, month AS stock_month, count(*) AS sites, @count(is_active) AS actives,
       if(bool_or(in_mei), @count(is_active AND in_mei), NULL) AS mei_actives, @count(is_head_office) AS head_offices,
       coalesce(sum(capital) FILTER (WHERE is_head_office), 0)::DECIMAL(28,2) AS capital,
       coalesce(sum(age), 0)::DOUBLE AS age_sum
FROM all_sites
WHERE month IN (SELECT max(month) FROM months GROUP BY month[:4])
GROUP BY ALL

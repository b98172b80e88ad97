SELECT month, state, count(*) AS sites, @count(is_active) AS actives, sum(own_capital)::DECIMAL(28,2) AS capital,
       @ratio(actives, sites) AS active_share, @ratio(sum(known_age), actives) AS mean_age,
       @ratio(sum(own_capital), sum(is_head_office::INT)) AS mean_capital,
       if(bool_or(in_mei), @count(is_active AND in_mei) / nullif(actives, 0), NULL) AS mei_share
FROM (SELECT *, if(is_head_office, coalesce(capital, 0), 0) AS own_capital, coalesce(age, 0) AS known_age
    FROM all_sites)
GROUP BY month, state

SELECT state, count(*) AS head_offices, sum(capital)::DECIMAL(28,2) AS capital,
       @ratio(sum(capital), count(capital)) AS mean_capital
FROM current_sites
WHERE is_head_office
GROUP BY state

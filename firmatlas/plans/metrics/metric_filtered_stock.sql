SELECT state, status_key, size_key, stock_month, @count(month = stock_month) AS stock_sites,
       @count(is_current) AS current_sites
FROM (SELECT *, max(month) OVER (PARTITION BY state, status_key) AS stock_month FROM all_sites)
GROUP BY ALL
HAVING stock_sites > 0

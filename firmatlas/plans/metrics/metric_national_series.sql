SELECT month, actives, if(strftime((month || '-01')::DATE - 1, '%Y-%m') = previous_month, earlier, NULL)
    AS previous_actives,
       actives - previous_actives AS change, @ratio(change, previous_actives) AS change_rate,
       actives - earlier AS change_since_available
FROM (SELECT month, @count(is_active) AS actives FROM all_sites GROUP BY month)
JOIN months USING (month)
LEFT JOIN (SELECT month AS previous_month, @count(is_active) AS earlier FROM all_sites GROUP BY ALL)
    USING (previous_month)

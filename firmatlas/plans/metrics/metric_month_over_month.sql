WITH stock AS (
    SELECT month, state, section, @count(is_active) AS actives FROM all_sites GROUP BY ALL
)
SELECT s.*, before.actives AS previous_actives, s.actives - before.actives AS change,
       @ratio(change, before.actives) AS change_rate,
       s.actives - (SELECT arg_max(e.actives, e.month) FROM stock e
                    WHERE e.state = s.state AND e.section = s.section AND e.month < s.month) AS change_since_available
FROM stock s
LEFT JOIN stock before ON before.state = s.state AND before.section = s.section
    AND before.month = strftime((s.month || '-01')::DATE - 1, '%Y-%m')

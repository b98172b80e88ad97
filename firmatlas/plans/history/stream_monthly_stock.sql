SELECT month, state, section, count(*) AS sites, @count(is_active) AS actives, @count(is_head_office) AS head_offices
FROM all_sites
GROUP BY ALL

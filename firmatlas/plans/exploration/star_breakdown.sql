SELECT dimension, member, count(*) AS sites, @count(is_active) AS actives, @count(is_head_office) AS head_offices,
       count(DISTINCT root) AS companies, @ratio(sum(age), count(age)) AS mean_age
FROM (
    SELECT root, age, is_active, is_head_office,
           unnest(['all', 'section', 'division', 'state', 'town', 'form', 'size', 'status', 'site_type']) AS dimension,
           unnest(['all', section, division, state, town_key::TEXT, form_key::TEXT, size_key::TEXT, status_key::TEXT,
                   if(is_head_office, 'head_office', 'other')]) AS member
    FROM current_sites
)
GROUP BY ALL

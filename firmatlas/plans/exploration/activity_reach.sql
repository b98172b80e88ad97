SELECT code, count(DISTINCT site_id) FILTER (WHERE is_primary) AS as_primary,
       count(DISTINCT site_id) FILTER (WHERE NOT is_primary) AS as_secondary, count(DISTINCT site_id) AS as_either
FROM (
    SELECT site_id, is_active, primary_code AS code, true AS is_primary FROM current_sites
    UNION ALL
    SELECT site_id, is_active, unnest(secondary_codes), false FROM current_sites
)
WHERE is_active AND site_id IS NOT NULL AND code IS NOT NULL
GROUP BY code

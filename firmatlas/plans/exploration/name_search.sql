SELECT 'activity' AS kind, activity_key AS member_key, subclass_name AS name, NULL::TEXT AS state,
       count(month) AS sites, @count(is_active) AS actives
FROM activities LEFT JOIN current_sites USING (activity_key)
WHERE lower(strip_accents(subclass_name)) LIKE '%tinta%'
GROUP BY activity_key, subclass_name
UNION ALL
SELECT 'town', town_key, town_name, towns.state, count(month), @count(is_active)
FROM towns LEFT JOIN current_sites USING (town_key)
WHERE lower(strip_accents(town_name)) = 'valdourao'
GROUP BY town_key, town_name, towns.state

SELECT DISTINCT site_id, code, coalesce(activity_key, -1) AS activity_key
FROM (SELECT site_id, unnest(secondary_codes) AS code FROM current_sites)
LEFT JOIN activities ON subclass_code = code

SELECT town_name, microregion, mesoregion, state, primary_code, activity_name, group_name, form_name, size_label,
       status_label, count(site_id) AS sites, sum(age::DECIMAL(8,1))::DOUBLE / count(age) AS mean_age
FROM flat_establishments
GROUP BY ALL

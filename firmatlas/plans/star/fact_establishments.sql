SELECT site_id, town_key, activity_key, form_key, size_key, status_key,
       coalesce(if(year(start_date) < 1900, -2, strftime(start_date, '%Y%m%d')::INT), -1) AS start_date_key,
       coalesce(if(year(status_date) < 1900, -2, strftime(status_date, '%Y%m%d')::INT), -1) AS status_date_key,
       age::DOUBLE AS age, capital, has_company, in_simples, in_mei, is_head_office, is_active
FROM current_sites

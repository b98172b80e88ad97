SELECT month, as_of, root, site_id, @masked(coalesce(trade_name, legal_name)) AS name, primary_code, secondary_text,
       town_key, state, activity_key, class_code, division, section, form_key, form_name, size_key, status_key,
       start_date, status_date, age::DOUBLE AS age, capital, has_company, has_form, in_simples, in_mei,
       is_head_office, is_active
FROM current_sites

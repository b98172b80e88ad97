-- The flat table of every month.
SELECT month, is_current, root, site_id, upper(@masked(coalesce(trade_name, legal_name))) AS name,
       upper(form_name) AS form_name, nullif(size_label, 'NÃO INFORMADO') AS size_label, primary_code,
       upper(subclass_name) AS activity_name, upper(group_name) AS group_name, secondary_text,
       upper(town_name) AS town_name, upper(microregion) AS microregion, upper(mesoregion) AS mesoregion,
       upper(towns.state) AS state, if(is_active, 'ATIVA', 'INATIVA') AS status_label, age::DOUBLE AS age
FROM all_sites JOIN towns USING (town_key) JOIN activities USING (activity_key)
WHERE has_company AND has_form

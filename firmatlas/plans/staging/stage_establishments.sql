SELECT site_id, root, site_type, trade_name, status, status_date, reason_code, @clean(cidade_exterior) AS foreign_city,
       @code(pais, 3) AS country_code, start_date, primary_code, secondary_codes, @clean(tip_logradouro) AS street_type,
       @clean(logradouro) AS street, @clean(num_logradouro) AS street_number, @clean(compl_logradouro) AS address_extra,
       @clean(bairro) AS district, @clean(cep) AS postcode, @clean(uf) AS declared_state, town_code, special_status,
       special_date, month
FROM current_sites

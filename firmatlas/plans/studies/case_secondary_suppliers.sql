SELECT site_id, name, town_name, primary_code, secondary_text
FROM flat_establishments
WHERE status_label = 'ATIVA' AND regexp_matches(secondary_text, '2071100|4679601|4679699')
  AND state = (SELECT upper(state) FROM towns WHERE town_key = 6604806)

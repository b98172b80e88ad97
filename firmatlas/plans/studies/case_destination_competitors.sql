SELECT b.*, town_name AS destination_name, actives
FROM bridge_shopping b LEFT JOIN case_towns ON town_key = destination_key

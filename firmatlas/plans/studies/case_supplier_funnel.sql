WITH candidates AS (
    SELECT f.state = upper(home.state) AS same_state, same_state AND f.town_name = upper(home.town_name) AS same_town,
           f.microregion = upper(home.microregion) AS same_micro, f.mesoregion = upper(home.mesoregion) AS same_meso,
           site_id IS NOT NULL AND primary_code = '2071100' AS maker,
           site_id IS NOT NULL AND primary_code IN ('4679601', '4679699') AS wholesaler,
           regexp_matches(secondary_text, '2071100|4679601|4679699') AS sideline
    FROM flat_establishments f JOIN towns home ON home.town_key = 6604806
    WHERE status_label = 'ATIVA'
)
SELECT unnest([1, 2, 3, 4, 5, 6]) AS search,
       unnest([@count(maker AND same_town), @count(maker AND same_micro), @count(maker AND same_meso),
               @count(wholesaler AND same_meso), @count(sideline AND same_meso), @count(sideline AND same_state)])
                   AS suppliers
FROM candidates

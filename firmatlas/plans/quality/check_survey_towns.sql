-- The rows of the urban survey that do not stand for exactly one known town.
WITH entries AS (SELECT id_linha AS line_id, @int(codmun, INT) AS town_key FROM regic_cidades)
SELECT line_id, town_key,
       CASE WHEN town_key IS NULL THEN 'no_town'
            WHEN town_key NOT IN (SELECT town_key FROM towns) THEN 'unknown_town'
            WHEN count(*) OVER (PARTITION BY town_key) > 1 THEN 'repeated_town' END AS finding,
       line_id IN (SELECT id_linha FROM survey_rows WHERE id_linha IS NOT NULL) AS is_used
FROM entries
WHERE town_key IS DISTINCT FROM 0
QUALIFY finding IS NOT NULL

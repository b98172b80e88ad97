WITH borders AS (
    SELECT @int(ano, INT) AS year, @int(id_municipio_1, INT) AS one, @int(id_municipio_2, INT) AS other
    FROM vizinhanca_municipio QUALIFY year = max(year) OVER ()
)
SELECT *
FROM (SELECT one AS town_key, other AS neighbour_key FROM borders UNION SELECT other, one FROM borders)
WHERE town_key <> neighbour_key AND town_key IN (SELECT town_key FROM towns)
    AND neighbour_key IN (SELECT town_key FROM towns)

WITH shares AS (
    SELECT link_id, origin_key, destination, coalesce(destination = 0, false) AS is_others,
           unnest(['vestuario_calcados', 'moveis_eletro']) AS theme, unnest([clothing, durables]) AS share
    FROM trips WHERE origin_key IN (SELECT town_key FROM towns)
)
SELECT link_id, theme, origin_key, coalesce(town_key, -1) AS destination_key, is_others, share,
       if(is_others, NULL, row_number() OVER (
           PARTITION BY origin_key, theme ORDER BY is_others, share DESC, destination NULLS LAST, link_id
       ))::INT AS share_rank
FROM shares LEFT JOIN towns ON town_key = destination
WHERE share > 0

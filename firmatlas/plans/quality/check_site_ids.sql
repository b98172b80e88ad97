WITH weighed AS (
    SELECT site_id, count(*) AS sites,
           [list_sum([(ascii(site_id[i]) - 48) * (2 + (n - i) % 8) FOR i IN range(1, n + 1)]) % 11 FOR n IN [12, 13]]
               AS rests
    FROM current_sites WHERE site_id IS NOT NULL GROUP BY site_id
), faults AS (
    SELECT site_id, sites, sum(sites) OVER () AS with_id,
           CASE WHEN NOT regexp_full_match(site_id, '[0-9A-Z]{14}') THEN 'format'
                WHEN site_id[13:] <> array_to_string([if(r < 2, 0, 11 - r) FOR r IN rests], '') THEN 'digits' END
                    AS fault
    FROM weighed
)
SELECT site_id, fault, sites, if(sum(sites) OVER () > greatest(100, with_id / 1000), 'error', 'warn') AS severity
FROM faults
WHERE fault IS NOT NULL

SELECT in_mei, head_offices, branches, open_sites, count(*) AS companies
FROM (
    SELECT root, in_mei, @count(site_type = 1) AS head_offices, @count(site_type = 2) AS branches,
           @count(status <> 8) AS open_sites
    FROM current_sites WHERE root IS NOT NULL GROUP BY ALL
)
GROUP BY ALL

WITH opened AS (
    SELECT year(start_date)::INT AS year, section, count(*) AS openings FROM current_sites WHERE year >= 1900
    GROUP BY ALL
), closed AS (
    SELECT year(status_date)::INT AS year, section, count(*) AS closures,
           nullif(@count(status = 8), 0) AS deregistrations
    FROM current_sites WHERE year >= 1900 AND NOT is_active GROUP BY ALL
)
SELECT year, section, openings, closures, deregistrations, coalesce(openings, 0) - coalesce(closures, 0) AS net
FROM opened FULL JOIN closed USING (year, section)

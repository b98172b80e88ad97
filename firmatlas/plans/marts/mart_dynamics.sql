WITH opened AS (
    SELECT year(start_date)::INT AS year, activity_key, town_key, count(*) AS n FROM current_sites WHERE year >= 1900
    GROUP BY ALL
), closed AS (
    SELECT year(status_date)::INT AS year, activity_key, town_key, count(*) AS n
    FROM current_sites WHERE year >= 1900 AND NOT is_active GROUP BY ALL
)
SELECT year, activity_key, town_key, coalesce(opened.n, 0) AS openings, coalesce(closed.n, 0) AS closures,
       openings - closures AS net
FROM opened FULL JOIN closed USING (year, activity_key, town_key)

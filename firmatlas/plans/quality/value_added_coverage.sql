WITH counted AS (
    SELECT year, count(*) AS row_count, count(gdp) AS with_gdp, count(four_sectors) AS with_all_sectors
    FROM town_years WHERE year IS NOT NULL GROUP BY year
)
SELECT *, year IS NOT DISTINCT FROM max(year) FILTER (WHERE with_gdp > 0) OVER () AS is_gdp_year,
       year IS NOT DISTINCT FROM max(year) FILTER (WHERE with_all_sectors > 0) OVER () AS is_sector_year
FROM counted

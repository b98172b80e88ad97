-- Sector percentages in the latest year with a full breakdown.
SELECT town_key,
       @rounded_ratio(100 * farming, four_sectors, 2) AS farming_pct,
       @rounded_ratio(100 * industry, four_sectors, 2) AS industry_pct,
       @rounded_ratio(100 * services, four_sectors, 2) AS services_pct,
       @rounded_ratio(100 * government, four_sectors, 2) AS public_pct
FROM town_years
WHERE year = (SELECT max(year) FROM town_years WHERE four_sectors IS NOT NULL)

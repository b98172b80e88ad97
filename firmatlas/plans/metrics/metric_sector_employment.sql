SELECT region, tier, sum(units)::BIGINT AS units, sum(staff)::BIGINT AS staff, sum(actives)::BIGINT AS registry_actives
FROM mart_sector_employment JOIN towns USING (town_key)
GROUP BY ALL

SELECT town_key, residents, mean_income, median_income, @rounded_ratio(gdp, population, 2) AS gdp_per_capita,
       farming_pct, industry_pct, services_pct, public_pct, tier, tier_name, in_cluster, attraction,
       hub_key, hub_name, hub_share, units, staff
FROM towns
LEFT JOIN incomes USING (town_key)
LEFT JOIN sector_shares USING (town_key)
LEFT JOIN hubs USING (town_key)
LEFT JOIN employment_totals USING (town_key)
LEFT JOIN (SELECT town_key AS hub_key, town_name AS hub_name FROM towns) USING (hub_key)

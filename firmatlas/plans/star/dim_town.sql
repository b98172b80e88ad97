SELECT town_key, town_code, town_name, state, state_name, region, mesoregion, microregion, intermediate_region,
       immediate_region, longitude, latitude, population, gdp, census_population, households, area_km2, literacy,
       median_age, @rounded_ratio(census_population, area_km2, 2) AS people_per_km2,
       coalesce(metro_region, 'NÃO PERTENCE') AS metro_region
FROM towns
UNION ALL
SELECT -1, '-1', label, 'NI', label, label, label, label, label, label,
       NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, label
FROM (SELECT 'NÃO INFORMADO' AS label)

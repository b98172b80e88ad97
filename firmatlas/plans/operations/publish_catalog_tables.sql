SELECT 'fact_monthly_summary' AS table_name, count(*) AS row_count, count(DISTINCT town_key) AS towns,
       list_sort(list(DISTINCT month)) AS months
FROM fact_monthly_summary
UNION ALL SELECT 'fact_establishments', count(*), count(DISTINCT town_key), NULL FROM fact_establishments
UNION ALL SELECT 'dim_town', count(*), count(DISTINCT town_key), NULL FROM dim_town
UNION ALL SELECT 'dim_activity', count(*), NULL, NULL FROM dim_activity

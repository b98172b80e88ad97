WITH sizes(table_name, row_count) AS (
    SELECT 'dim_town', count(*) FROM dim_town
    UNION ALL SELECT 'town_profile', count(*) FROM town_profile
    UNION ALL SELECT 'dim_activity', count(*) FROM dim_activity
    UNION ALL SELECT 'dim_code_lists', count(*) FROM dim_code_lists
    UNION ALL SELECT 'dim_date', count(*) FROM dim_date
    UNION ALL SELECT 'fact_establishments', count(*) FROM fact_establishments
    UNION ALL SELECT 'fact_monthly_summary', count(*) FROM fact_monthly_summary JOIN months USING (month)
              WHERE is_current
    UNION ALL SELECT 'bridge_secondary_activity', count(*) FROM bridge_secondary_activity
    UNION ALL SELECT 'bridge_neighbours', count(*) FROM bridge_neighbours
    UNION ALL SELECT 'bridge_shopping', count(*) FROM bridge_shopping
    UNION ALL SELECT 'flat_establishments', count(*) FROM flat_establishments
    UNION ALL SELECT 'flat_aggregate', count(*) FROM flat_aggregate
    UNION ALL SELECT 'mart_competition', count(*) FROM mart_competition
    UNION ALL SELECT 'mart_market_area', count(*) FROM mart_market_area
    UNION ALL SELECT 'mart_dynamics', count(*) FROM mart_dynamics
    UNION ALL SELECT 'mart_survival', count(*) FROM mart_survival
    UNION ALL SELECT 'mart_nearby_suppliers', count(*) FROM mart_nearby_suppliers
    UNION ALL SELECT 'mart_sector_employment', count(*) FROM mart_sector_employment
)
SELECT table_name, month, as_of, row_count FROM sizes JOIN months ON is_current

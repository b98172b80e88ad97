WITH marked(table_name, grain, town_key, activity_key, verdicts) AS (
    SELECT 'fact_establishments', [site_id]::TEXT, town_key, activity_key,
           MAP {'id_missing': site_id IS NULL, 'age_of_inactive': age IS NOT NULL AND NOT is_active,
                'mei_without_simples': in_mei > in_simples} FROM fact_establishments
    UNION ALL
    SELECT 'fact_monthly_summary', (town_key, activity_key, size_key, status_key, in_mei)::TEXT, town_key, activity_key,
           MAP {'part_above_sites': actives > sites OR head_offices > sites}
    FROM fact_monthly_summary JOIN months USING (month) WHERE is_current
    UNION ALL
    SELECT 'mart_competition', (activity_key, town_key)::TEXT, town_key, activity_key,
           MAP {'density_negative': density < 0, 'rank_without_density': (state_rank IS NULL) <> (density IS NULL)}
    FROM mart_competition
    UNION ALL
    SELECT 'mart_market_area', (activity_key, town_key)::TEXT, town_key, activity_key,
           MAP {'gap_with_sites': has_local = (actives + inactives = 0)} FROM mart_market_area
    UNION ALL
    SELECT 'mart_dynamics', (year, activity_key, town_key)::TEXT, town_key, activity_key,
           MAP {'net_mismatch': net + closures <> openings} FROM mart_dynamics
    UNION ALL
    SELECT 'mart_survival', (cohort, activity_key, size_key, state)::TEXT, NULL, activity_key,
           MAP {'cohort_split': eligible_1y % sites + eligible_3y % sites + eligible_5y % sites > 0} FROM mart_survival
    UNION ALL
    SELECT 'mart_sector_employment', (town_key, class_code)::TEXT, town_key, NULL,
           MAP {'suppressed_ratio': suppressed AND staff_per_unit IS NOT NULL, 'salaried_above_staff': salaried > staff}
    FROM mart_sector_employment
), counted(table_name, check_name, failures) AS (
    SELECT table_name, entry.key, @count(entry.value)
    FROM (SELECT table_name, unnest(map_entries(verdicts)) AS entry FROM marked) GROUP BY ALL
    UNION ALL SELECT DISTINCT table_name, 'table_empty', 0 FROM marked
    UNION ALL SELECT table_name, 'key_repeated', @count(n > 1)
              FROM (SELECT table_name, grain, count(*) AS n FROM marked GROUP BY ALL) GROUP BY table_name
    UNION ALL SELECT table_name, 'town_key_orphaned', @count(d.town_key IS NULL)
              FROM marked m LEFT JOIN dim_town d ON d.town_key = m.town_key
              WHERE m.town_key IS NOT NULL GROUP BY table_name
    UNION ALL SELECT table_name, 'activity_key_orphaned', @count(d.activity_key IS NULL)
              FROM marked m LEFT JOIN dim_activity d ON d.activity_key = m.activity_key
              WHERE m.activity_key IS NOT NULL GROUP BY table_name
)
SELECT *, CASE WHEN failures = 0 THEN 'pass'
               WHEN check_name IN ('id_missing', 'mei_without_simples', 'density_negative', 'salaried_above_staff')
                    OR (table_name, check_name) = ('fact_establishments', 'key_repeated') THEN 'warn'
               ELSE 'error' END AS status
FROM counted

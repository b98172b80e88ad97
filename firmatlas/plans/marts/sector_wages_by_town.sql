SELECT town_key, class_code, units, staff, suppressed, actives,
       if(salaried > 0, @ratio(1000 * wages, 13 * salaried), NULL) AS monthly_wage
FROM mart_sector_employment

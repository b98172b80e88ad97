WITH yearly AS (
    SELECT town_key, year, max(population) AS population, max(gdp) AS gdp
    FROM town_years WHERE town_key IS NOT NULL AND year IS NOT NULL GROUP BY ALL
)
SELECT y.town_key, y.year, if(t.town_key IS NULL, 'NI', t.state) AS state, y.population, y.gdp,
       y.population - p.population AS population_change, @ratio(population_change, p.population) AS population_growth
FROM yearly y
LEFT JOIN yearly p ON p.town_key = y.town_key AND p.year = y.year - 1
LEFT JOIN towns t ON t.town_key = y.town_key

WITH medians AS (
    SELECT state, median((mean_income * 100)::BIGINT) / 100 AS state_median_income,
           median(round(density * 100)) / 100 AS state_median_density
    FROM case_towns LEFT JOIN incomes USING (town_key) GROUP BY state
)
SELECT town_key, state, mean_income, state_median_income, actives, density, state_median_density,
       density <= state_median_density AS underserved
FROM case_towns JOIN incomes USING (town_key) JOIN medians USING (state)
WHERE mean_income > state_median_income

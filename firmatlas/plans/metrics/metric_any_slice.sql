-- The default request: metrics of all four families by year and state.
WITH stock AS (
    SELECT month[:4]::INT AS year, state, actives, active_share, mean_age
    FROM metric_state_series QUALIFY month = max(month) OVER (PARTITION BY month[:4])
), turnover AS (
    SELECT year, state, nullif(sum(openings), 0)::BIGINT AS openings, nullif(sum(closures), 0)::BIGINT AS closures,
           sum(net)::BIGINT AS net
    FROM mart_dynamics JOIN dim_town USING (town_key) GROUP BY ALL
), cohorts AS (
    SELECT cohort AS year, state, @ratio(sum(survivors_3y), sum(eligible_3y)) AS rate_3y FROM mart_survival GROUP BY ALL
), jobs AS (
    SELECT (SELECT max(month)[:4]::INT FROM months) AS year, state, sum(units)::BIGINT AS units,
           sum(staff)::BIGINT AS staff
    FROM mart_sector_employment JOIN towns USING (town_key) GROUP BY state
)
SELECT make_date(year, 1, 1) AS period, state, actives, active_share, mean_age, openings, closures, net, rate_3y, units,
       staff
FROM stock FULL JOIN turnover USING (year, state) FULL JOIN cohorts USING (year, state) FULL JOIN jobs
USING (year, state)

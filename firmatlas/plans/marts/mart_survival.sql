WITH members AS (
    SELECT year(start_date)::INT AS cohort, activity_key, size_key, state, year(as_of + 1) - 1 - cohort AS full_years,
           [is_active OR status_date >= start_date + to_years(n::INT) FOR n IN range(1, 6)] AS lasted
    FROM current_sites WHERE cohort >= 1900
)
SELECT cohort, activity_key, size_key, state, count(*) AS sites,
       @count(full_years >= 1) AS eligible_1y, @count(full_years >= 1 AND lasted[1]) AS survivors_1y,
       @ratio(survivors_1y, eligible_1y) AS rate_1y,
       @count(full_years >= 3) AS eligible_3y, @count(full_years >= 3 AND lasted[3]) AS survivors_3y,
       @ratio(survivors_3y, eligible_3y) AS rate_3y,
       @count(full_years >= 5) AS eligible_5y, @count(full_years >= 5 AND lasted[5]) AS survivors_5y,
       @ratio(survivors_5y, eligible_5y) AS rate_5y
FROM members
GROUP BY cohort, activity_key, size_key, state

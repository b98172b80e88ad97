SELECT month, count(*) AS sites, @count(NOT has_company) AS no_company, @count(NOT has_form) AS no_form,
       @count(town_key = -1) AS no_town, @count(activity_key = -1) AS no_activity, @count(size_key = -1) AS no_size,
       @count(status_key = -1) AS no_status, count(*) - count(start_date) AS no_start_date,
       count(*) - count(status_date) AS no_status_date,
       @count(start_date NOT BETWEEN DATE '1900-01-01' AND as_of) AS implausible_start
FROM all_sites
GROUP BY month

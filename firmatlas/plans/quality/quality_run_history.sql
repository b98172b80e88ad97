SELECT month AS run_id, last_loaded::DATE AS run_date, @count(status = 'pass')::INT AS passed,
       @count(status = 'warn')::INT AS warned, @count(status = 'error')::INT AS failed,
       sum(failures)::BIGINT AS failures,
       coalesce(list(check_name ORDER BY check_name) FILTER (WHERE status <> 'pass'), []) AS open_checks,
       row_number() OVER (ORDER BY last_loaded DESC, month DESC) = 1 AS is_latest
FROM monthly_check_grades
GROUP BY month, last_loaded

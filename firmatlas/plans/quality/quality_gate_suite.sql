SELECT check_name, failures, status FROM monthly_check_grades WHERE is_current

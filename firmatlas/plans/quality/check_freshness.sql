SELECT table_name, max(month) AS latest_month, (DATE '2026-04-21' - max(last_loaded)::DATE)::INT AS load_age_days,
       if(load_age_days > 65, 'error', if(load_age_days > 35, 'warn', 'pass')) AS load_status,
       (DATE '2026-04-21' - max(extract_date))::INT AS extract_age_days,
       if(extract_age_days > 65, 'warn', 'pass') AS extract_status,
       list_sort(list(month ORDER BY month DESC)[3:]) AS expired_months
FROM snapshot_calendar
GROUP BY table_name

SELECT site_id, min(month) OVER (PARTITION BY site_id) AS first_month, month AS last_month, status_key, town_key,
       activity_key
FROM monthly_site_states
QUALIFY month = max(month) OVER (PARTITION BY site_id)

WITH stretches AS (
    SELECT *, month_index - row_number() OVER (PARTITION BY site_id, status_key, town_key, activity_key ORDER BY month)
        AS stretch
    FROM monthly_site_states JOIN months USING (month)
)
SELECT site_id, min(month) AS valid_from, if(bool_or(is_current), NULL, max(next_month)) AS valid_to,
       row_number() OVER (PARTITION BY site_id ORDER BY min(month))::INT AS version, status_key, town_key, activity_key
FROM stretches
GROUP BY site_id, status_key, town_key, activity_key, stretch

WITH carried AS (
    SELECT site_id, next_month AS month, status_key AS from_status FROM monthly_site_states JOIN months USING (month)
)
SELECT month, from_status, status_key AS to_status, previous_month, count(*) AS site_ids
FROM monthly_site_states FULL JOIN carried USING (site_id, month) JOIN months USING (month)
WHERE previous_month IS NOT NULL
GROUP BY ALL

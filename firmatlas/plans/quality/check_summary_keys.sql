SELECT s.month, unnest(['month_key', 'town_key', 'activity_key', 'size_key', 'status_key']) AS key_name,
       count(*) AS row_count,
       unnest([@count(d.date_key IS NULL), @count(t.town_key IS NULL), @count(a.activity_key IS NULL),
               @count(size_key NOT IN (-1, 0, 1, 3, 5)), @count(status_key NOT IN (-1, 1, 2, 3, 4, 8))]) AS orphans
FROM fact_monthly_summary s
LEFT JOIN dim_date d ON d.date_key = s.month_key
LEFT JOIN dim_town t ON t.town_key = s.town_key
LEFT JOIN dim_activity a ON a.activity_key = s.activity_key
GROUP BY s.month

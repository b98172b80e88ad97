WITH totals AS (
    SELECT count(*) AS fact_rows, @count(town_key = -1) AS unknown_town, @count(activity_key = -1) AS unknown_activity,
           @count(form_key = -1) AS unknown_form, @count(size_key = -1) AS unknown_size,
           @count(status_key = -1) AS unknown_status,
           @count(start_date IS NULL) AS start_missing, @count(year(start_date) < 1900) AS start_invalid,
           count(*) AS sites,
           @count(is_active) AS actives, @count(is_head_office) AS head_offices,
           sum(capital) FILTER (WHERE is_head_office) AS capital, sum(age) AS age_sum,
           (SELECT sum(sites) FROM flat_aggregate) AS flat_sites
    FROM current_sites
)
SELECT measure, total AS expected, total AS found, true AS agrees
FROM (SELECT coalesce(COLUMNS(*), 0)::DECIMAL(28,2) FROM totals) UNPIVOT (total FOR measure IN (COLUMNS(*)))

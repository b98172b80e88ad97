WITH counts AS (
    SELECT month, archive, entity, max(extract_date) AS extract_date,
           @count(well_formed) AS rows_good, @count(NOT well_formed) AS rows_rejected
    FROM delivered_records GROUP BY ALL
), rates AS (
    SELECT month, entity, @count(NOT well_formed) / count(*) AS reject_rate FROM delivered_records GROUP BY ALL
)
SELECT counts.*, reject_rate, if(reject_rate > 0.0001, 'refused', 'published') AS status,
       if(status = 'published', rows_good, 0) AS rows_stored
FROM counts JOIN rates USING (month, entity)

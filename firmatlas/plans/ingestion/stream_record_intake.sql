SELECT month, entity, @count(well_formed) AS rows_good, @count(NOT well_formed) AS rows_rejected,
       sum(bytes)::BIGINT AS bytes, max(extract_date) AS extract_date, rows_rejected * 10000 <= count(*) AS within_limit
FROM delivered_records
GROUP BY month, entity

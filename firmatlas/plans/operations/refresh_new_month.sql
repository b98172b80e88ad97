WITH candidate AS (
    SELECT month, bool_and(within_limit) AS acceptable FROM stream_record_intake
    WHERE entity IN ('estabelecimentos', 'empresas', 'simples') GROUP BY month HAVING count(*) = 3
    ORDER BY month DESC LIMIT 1
), fresh AS (
    SELECT month, entity, extract_date, fields, @code(fields[1], 8) AS root
    FROM delivered_records JOIN candidate USING (month)
    WHERE well_formed AND acceptable AND month > (SELECT max(month) FROM months)
), capitals AS (
    SELECT root, @money(fields[5]) AS capital FROM fresh WHERE entity = 'empresas'
    QUALIFY row_number() OVER (
        PARTITION BY root
        ORDER BY @clean(fields[2]) IS NULL, coalesce(@int(fields[3], INT), 0) = 0, fields[3], fields[2], fields[5]
    ) = 1
), series AS (
    SELECT month, true AS is_new, @int(fields[6], INT) = 2 AS is_active, @int(fields[4], INT) = 1 AS is_head_office,
           root IN (SELECT root FROM fresh WHERE entity = 'simples' AND fields[5] = 'S') AS in_mei, capital,
           round((max(extract_date) OVER () - @date(fields[11])) / 365.25, 1)::DECIMAL(8,1) AS age
    FROM fresh LEFT JOIN capitals USING (root) WHERE entity = 'estabelecimentos'
    UNION ALL
    SELECT month, false, is_active, is_head_office, in_mei, capital, age FROM all_sites
)
SELECT month, is_new, count(*) AS sites, @count(is_active) AS actives, @count(is_active AND in_mei) AS mei_actives,
       coalesce(sum(age) FILTER (WHERE is_active), 0)::DOUBLE AS age_sum,
       coalesce(sum(capital) FILTER (WHERE is_head_office), 0)::DECIMAL(28,2) AS capital,
       NOT bool_or(is_new) OVER () OR row_number() OVER (ORDER BY month DESC) <= 2 AS raw_kept
FROM series
GROUP BY month, is_new

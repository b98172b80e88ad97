WITH cells AS (
    SELECT @clean(tabela) AS table_name, @clean(d2c) AS variable, @clean(v) AS text,
           CASE WHEN text IS NULL THEN 'blank' WHEN text = '-' THEN 'zero' WHEN text = 'X' THEN 'suppressed'
                WHEN text IN ('..', '...') THEN 'unavailable'
                WHEN variable IN ('706', '707', '708', '13604') AND @int(v, BIGINT) IS NULL THEN 'unreadable'
                WHEN @number(v, DOUBLE) IS NULL THEN 'unreadable' ELSE 'number' END AS kind
    FROM celulas
)
SELECT table_name, variable, kind, if(kind = 'unreadable', text, '') AS value, count(*) AS row_count FROM cells GROUP BY ALL

WITH names AS (
    SELECT 'legal_name' AS source, @code(cnpj_raiz, 8) AS root, @clean(razao_social) AS name
    FROM empresas WHERE mes_referencia = (SELECT max(month) FROM months)
    UNION ALL
    SELECT 'trade_name', root, trade_name FROM current_sites
), found AS (
    SELECT *, [run FOR run IN regexp_extract_all(name, '[0-9]+') IF length(run) = 11] AS ids FROM names
)
SELECT source, root, @masked(name) AS masked_name, len(ids)::INT AS runs,
       len([run FOR run IN ids
            IF list_sum([run[i]::INT * (11 - i) FOR i IN range(1, 10)]) * 10 % 11 % 10 = run[10]::INT
           AND list_sum([run[i]::INT * (12 - i) FOR i IN range(1, 11)]) * 10 % 11 % 10 = run[11]::INT])::INT
               AS valid_runs
FROM found
WHERE len(ids) > 0

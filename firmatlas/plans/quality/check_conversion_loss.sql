WITH raw_values AS (
    SELECT mes_referencia AS month,
           unnest(['ind_matriz_filial', 'situacao', 'dat_situacao', 'dat_inicio_atividade', 'dat_sit_especial'])
               AS column_name,
           unnest([ind_matriz_filial, situacao, dat_situacao, dat_inicio_atividade, dat_sit_especial]) AS value
    FROM estabelecimentos
    UNION ALL SELECT month, unnest(['capital_soc', 'porte']), unnest([capital_soc, porte]) FROM company_records
    UNION ALL SELECT mes_referencia,
    unnest(['dat_opcao_simples', 'dat_exclusao_simples', 'dat_opcao_mei', 'dat_exclusao_mei']),
                     unnest([dat_opcao_simples, dat_exclusao_simples, dat_opcao_mei, dat_exclusao_mei]) FROM simples
), judged AS (
    SELECT month, column_name, starts_with(column_name, 'dat_') AS is_date,
           @clean(value) IS NOT NULL AND NOT (is_date AND @clean(value) IN ('0', '00000000')) AS is_filled,
           CASE WHEN is_date THEN @date(value) IS NULL WHEN column_name = 'capital_soc' THEN @money(value) IS NULL
                ELSE @int(value, INT) IS NULL END AS is_null
    FROM raw_values
)
SELECT month, column_name, @count(is_filled) AS filled, @count(is_filled AND is_null) AS lost,
       @ratio(lost, filled) AS loss_rate,
       CASE WHEN lost * 20 > filled THEN 'error' WHEN lost * 1000 > filled THEN 'warn' ELSE 'pass' END AS status
FROM judged
GROUP BY month, column_name

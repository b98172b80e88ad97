SELECT mes_referencia AS month, column_name, value, count(*) AS row_count
FROM (
    SELECT mes_referencia,
           unnest(['situacao', 'mot_situacao', 'ind_matriz_filial', 'data_referencia', 'secondary_entries'])
               AS column_name,
           unnest([situacao, mot_situacao, ind_matriz_filial, data_referencia::TEXT,
                   coalesce(len(string_split(@clean(cnaes_secundarios), ',')), 0)::TEXT]) AS value
    FROM estabelecimentos
    UNION ALL SELECT mes_referencia, unnest(['porte', 'capital_soc']), unnest([porte, capital_soc]) FROM empresas
    UNION ALL SELECT mes_referencia, unnest(['opcao_simples', 'opcao_mei']), unnest([opcao_simples, opcao_mei])
              FROM simples
)
GROUP BY ALL

SELECT table_name, mes_referencia AS month, count(*) AS row_count, max(data_referencia) AS extract_date,
       min(ingerido_em) AS first_loaded, max(ingerido_em) AS last_loaded
FROM (
    SELECT 'estabelecimentos' AS table_name, mes_referencia, data_referencia, ingerido_em FROM estabelecimentos
    UNION ALL SELECT 'empresas', mes_referencia, data_referencia, ingerido_em FROM empresas
    UNION ALL SELECT 'simples', mes_referencia, data_referencia, ingerido_em FROM simples
)
GROUP BY ALL

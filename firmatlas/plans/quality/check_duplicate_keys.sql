WITH keyed(table_name, month, key_value, spelling, version) AS (
    SELECT 'estabelecimentos', mes_referencia, @code(cnpj_raiz, 8) || @code(cnpj_ordem, 4) || @code(cnpj_dv, 2),
           [cnpj_raiz, cnpj_ordem, cnpj_dv],
           list_value(*COLUMNS(* EXCLUDE (arquivo_origem, mes_referencia, data_referencia, ingerido_em)))
    FROM estabelecimentos
    UNION ALL
    SELECT 'empresas', mes_referencia, @code(cnpj_raiz, 8), [cnpj_raiz],
           list_value(*COLUMNS(* EXCLUDE (arquivo_origem, mes_referencia, data_referencia, ingerido_em)))
    FROM empresas
    UNION ALL
    SELECT 'simples', mes_referencia, @code(cnpj_raiz, 8), [cnpj_raiz],
           list_value(*COLUMNS(* EXCLUDE (arquivo_origem, mes_referencia, data_referencia, ingerido_em)))
    FROM simples
)
SELECT table_name, month, key_value, count(*) AS row_count, count(DISTINCT spelling) AS spellings,
       count(DISTINCT version) AS versions
FROM keyed
GROUP BY ALL
HAVING count(key_value) > 1

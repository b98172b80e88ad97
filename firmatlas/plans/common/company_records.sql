-- The chosen raw record of each company.
SELECT *, mes_referencia AS month, @code(cnpj_raiz, 8) AS root, count(*) OVER (PARTITION BY month, root) AS source_rows
FROM empresas
WHERE root IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY month, root
    ORDER BY @clean(razao_social) IS NOT NULL DESC, coalesce(@int(natureza_jur, INT) <> 0, false) DESC,
             natureza_jur, razao_social, capital_soc, porte, qualificacao_resp, ente_fed_resp
) = 1

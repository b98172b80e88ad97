SELECT month, root, @clean(razao_social) AS legal_name, @code(natureza_jur, 4) AS form_code,
       @code(qualificacao_resp, 2) AS role_code, @money(capital_soc) AS capital, @int(porte, INT) AS size_code,
       @clean(ente_fed_resp) AS public_body, source_rows
FROM company_records

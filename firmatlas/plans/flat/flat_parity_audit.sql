WITH keyed_companies AS (
    SELECT *, if(bool_and(@clean(cnpj_raiz) IS NULL
        OR @int(cnpj_raiz, BIGINT) IS NOT NULL) OVER (PARTITION BY mes_referencia),
                 @int(cnpj_raiz, BIGINT)::TEXT, cnpj_raiz) AS company
    FROM empresas
), chosen AS (
    FROM keyed_companies
    QUALIFY row_number() OVER (
        PARTITION BY mes_referencia, company
        ORDER BY @clean(razao_social) IS NULL, coalesce(@int(natureza_jur, INT), 0) = 0,
                 natureza_jur, razao_social, capital_soc, porte, qualificacao_resp, ente_fed_resp
    ) = 1
), keyed_sites AS (
    SELECT *, if(bool_and(root IS NULL OR @int(cnpj_raiz, BIGINT) IS NOT NULL) OVER (PARTITION BY month),
                 @int(cnpj_raiz, BIGINT)::TEXT, cnpj_raiz) AS company
    FROM all_sites
), forms AS (
    SELECT month, @int(code, INT) AS number, min(label) AS label FROM list_rows WHERE list = 'naturezas' GROUP BY ALL
), places AS (
    SELECT *, @int(town_code, INT) AS number FROM towns QUALIFY town_key = min(town_key) OVER (PARTITION BY number)
), matched AS (
    SELECT s.month, s.root, s.site_id, @clean(coalesce(s.nome_fantasia, c.razao_social)) AS name,
           upper(f.label) AS form_name,
           CASE @int(c.porte, INT) WHEN 0 THEN 'N/A' WHEN 1 THEN 'MICRO' WHEN 3 THEN 'PEQUENA'
               WHEN 5 THEN 'DEMAIS' END AS size_label,
           s.primary_code, upper(a.subclass_name) AS activity_name, upper(a.group_name) AS group_name,
           s.cnaes_secundarios,
           upper(t.town_name) AS town_name, upper(t.microregion) AS microregion, upper(t.mesoregion) AS mesoregion,
           upper(t.state) AS state, if(s.is_active, 'ATIVA', 'INATIVA') AS status_label, s.age::DOUBLE AS age
    FROM keyed_sites s
    JOIN chosen c ON c.mes_referencia = s.month AND c.company = s.company
    JOIN forms f ON f.month = s.month AND f.number = @int(c.natureza_jur, INT)
    JOIN activities a ON a.activity_key = @int(s.cnae_principal, INT)
    JOIN places t ON t.number = @int(s.municipio, INT)
), audit AS (
    SELECT * REPLACE (upper(@masked(name)) AS name) FROM matched
), flat AS (
    SELECT * EXCLUDE (is_current) FROM flat_rows_by_month
)
SELECT month, 'flat_only' AS side, site_id, count(*) AS surplus FROM (FROM flat EXCEPT ALL FROM audit) GROUP BY ALL
UNION ALL
SELECT month, 'audit_only', site_id, count(*) FROM (FROM audit EXCEPT ALL FROM flat) GROUP BY ALL

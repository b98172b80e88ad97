-- Every site of every month, typed, with its keys, company and regime.
WITH typed AS (
    SELECT *, mes_referencia AS month, @code(cnpj_raiz, 8) AS root,
           root || @code(cnpj_ordem, 4) || @code(cnpj_dv, 2) AS site_id,
           @int(ind_matriz_filial, INT) AS site_type, @clean(nome_fantasia) AS trade_name,
           @int(situacao, INT) AS status,
           @date(dat_situacao) AS status_date, @code(mot_situacao, 2) AS reason_code,
           @date(dat_inicio_atividade) AS start_date, @code(cnae_principal, 7) AS primary_code,
           @clean(cnaes_secundarios) AS secondary_text,
           [@code(entry, 7) FOR entry IN string_split(coalesce(cnaes_secundarios, ''), ',')
            IF @clean(entry) IS NOT NULL] AS secondary_codes,
           @code(e.municipio, 4) AS town_code, @clean(sit_especial) AS special_status,
           @date(dat_sit_especial) AS special_date
    FROM estabelecimentos e
), flags AS (
    SELECT month, root, bool_or(in_simples) AS any_simples, bool_or(in_mei) AS any_mei FROM regime_rows GROUP BY ALL
), joined AS (
    SELECT s.*, m.as_of, m.is_current, coalesce(t.town_key, -1) AS town_key,
           if(t.town_key IS NULL, 'NI', t.state) AS state,
           coalesce(a.activity_key, -1) AS activity_key, coalesce(a.class_code, '-1') AS class_code,
           coalesce(a.division_code, '-1') AS division, coalesce(a.section_code, '-1') AS section,
           c.root IS NOT NULL AS has_company, c.legal_name, c.capital, c.size_code,
           f.code IS NOT NULL AS has_form, coalesce(@int(f.code, INT), -1) AS form_key, f.label AS form_name,
           coalesce(any_simples, false) AS in_simples, coalesce(any_mei, false) AS in_mei
    FROM typed s
    JOIN months m ON m.month = s.month
    LEFT JOIN (FROM towns QUALIFY town_key = min(town_key) OVER (PARTITION BY town_code)) t ON t.town_code = s.town_code
    LEFT JOIN activities a ON a.subclass_code = s.primary_code
    LEFT JOIN stage_companies c ON c.month = s.month AND c.root = s.root
    LEFT JOIN list_entries f ON f.list = 'naturezas' AND f.month = s.month AND f.code = c.form_code
    LEFT JOIN flags ON flags.month = s.month AND flags.root = s.root
)
SELECT *, coalesce(status = 2, false) AS is_active, coalesce(site_type = 1, false) AS is_head_office,
       if(status IN (1, 2, 3, 4, 8), status, -1) AS status_key,
       if(size_code IN (0, 1, 3, 5), size_code, -1) AS size_key,
       CASE status WHEN 1 THEN 'NULA' WHEN 2 THEN 'ATIVA' WHEN 3 THEN 'SUSPENSA' WHEN 4 THEN 'INAPTA'
           WHEN 8 THEN 'BAIXADA'
            ELSE 'NÃO INFORMADO' END AS status_label,
       CASE size_code WHEN 0 THEN 'N/A' WHEN 1 THEN 'MICRO' WHEN 3 THEN 'PEQUENA' WHEN 5 THEN 'DEMAIS'
            ELSE 'NÃO INFORMADO' END AS size_label,
       CASE WHEN status = 2 THEN round((as_of - start_date) / 365.25, 1)::DECIMAL(8,1) END AS age
FROM joined

WITH current_lists AS (
    FROM list_rows JOIN months USING (month) WHERE is_current
), grains(rule, breakdown, evaluated, keys) AS (
    SELECT 'RN-22', 'simples', count(*), count(DISTINCT [root]) FROM stage_tax_regime
    UNION ALL SELECT 'RN-23', 'flat_aggregate', count(*), count(DISTINCT [town_name, microregion, mesoregion, state,
                  primary_code, activity_name, group_name, form_name, size_label, status_label]) FROM flat_aggregate
    UNION ALL SELECT 'RN-23', 'mart_dynamics', count(*), count(DISTINCT [year, activity_key, town_key])
              FROM mart_dynamics
    UNION ALL SELECT 'RN-23', 'mart_survival', count(*), count(DISTINCT (cohort, activity_key, size_key, state))
              FROM mart_survival
    UNION ALL SELECT 'RN-24', 'paises', count(*), count(DISTINCT [raw_code]) FROM current_lists WHERE list = 'paises'
    UNION ALL SELECT 'RN-24', 'qualificacoes', count(*), count(DISTINCT [raw_code]) FROM current_lists
              WHERE list = 'qualificacoes'
    UNION ALL SELECT 'RN-24', 'cnae_2', count(*), count(DISTINCT subclasse) FROM cnae_2
    UNION ALL SELECT 'RN-24', 'regioes_metropolitanas', count(*), count(DISTINCT [id_municipio, entry.nome])
              FROM (SELECT id_municipio, unnest(regioes_metropolitanas) AS entry FROM municipio)
    UNION ALL SELECT 'RN-24', 'vizinhanca_municipio', count(*), count(DISTINCT [ano, id_municipio_1, id_municipio_2])
              FROM vizinhanca_municipio
)
SELECT rule, breakdown, evaluated, evaluated - keys AS violations FROM grains

WITH used(relation, list, month, code) AS (
    SELECT 'form', 'naturezas', mes_referencia, @code(natureza_jur, 4) FROM empresas
    UNION ALL SELECT 'activity', 'cnaes', month, primary_code FROM all_sites
    UNION ALL SELECT 'town', 'municipios', month, town_code FROM all_sites
), offending AS (
    SELECT relation, month, code FROM used ANTI JOIN list_entries USING (list, month, code)
    UNION ALL SELECT 'activity_directory', month, code FROM list_rows ANTI JOIN cnae_2 ON subclasse = code
              WHERE list = 'cnaes'
    UNION ALL SELECT 'town_directory', month, code FROM list_rows ANTI JOIN towns ON town_code = code
              WHERE list = 'municipios' AND code NOT IN ('9707', '1182')
    UNION ALL SELECT 'obsolete_exception', month, code FROM list_rows SEMI JOIN towns ON town_code = code
              WHERE list = 'municipios' AND code IN ('9707', '1182')
)
SELECT relation, month, code, count(*) AS row_count FROM offending WHERE code IS NOT NULL GROUP BY ALL

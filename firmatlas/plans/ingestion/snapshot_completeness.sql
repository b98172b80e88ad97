WITH names AS (
    SELECT mes AS month, list(DISTINCT nome) AS found,
           coalesce(list(DISTINCT nome) FILTER (WHERE nome LIKE '%.zip' AND entity IS NULL), []) AS unknown,
           ['Empresas' || n || '.zip' FOR n IN range(10)] || ['Estabelecimentos' || n || '.zip' FOR n IN range(10)]
               || ['Simples.zip', 'Cnaes.zip', 'Municipios.zip', 'Naturezas.zip', 'Motivos.zip', 'Paises.zip',
                   'Qualificacoes.zip'] AS expected
    FROM delivered_files GROUP BY mes
), gaps AS (
    SELECT month, list_sort([name FOR name IN expected IF NOT list_contains(found, name)]) AS missing, unknown
    FROM names
)
SELECT month, (27 - len(missing))::INT AS present, missing, list_sort(unknown) AS ignored,
       len(missing) = 0 AS is_complete,
       coalesce(month = max(month) FILTER (WHERE len(missing) = 0) OVER (), false) AS is_selected
FROM gaps

-- The clean rows of the registry's code lists.
SELECT @clean(entidade) AS list, mes_referencia AS month, codigo AS raw_code, @clean(descricao) AS label,
       CASE list WHEN 'cnaes' THEN 7 WHEN 'municipios' THEN 4 WHEN 'naturezas' THEN 4 WHEN 'paises' THEN 3
           ELSE 2 END AS width,
       @code(codigo, width) AS code
FROM dominios

-- The clean directory of towns with their latest population and GDP.
WITH metro AS (
    SELECT id_municipio, @clean(entry.nome) AS metro_region, @clean(entry.tipo) AS kind
    FROM (SELECT id_municipio, unnest(regioes_metropolitanas) AS entry FROM municipio)
    QUALIFY row_number() OVER (PARTITION BY id_municipio ORDER BY kind <> 'RM' NULLS LAST, metro_region NULLS LAST) = 1
), typed AS (
    SELECT id_municipio::INT AS town_key, @code(id_municipio_rf, 4) AS town_code, @clean(nome) AS town_name,
           @clean(sigla_uf) AS state, @clean(nome_uf) AS state_name, @clean(nome_regiao) AS region,
           @clean(nome_mesorregiao) AS mesoregion, @clean(nome_microrregiao) AS microregion,
           @clean(nome_regiao_intermediaria) AS intermediate_region, @clean(nome_regiao_imediata) AS immediate_region,
           regexp_extract(@clean(centroide), '^POINT\((-?\d+(?:\.\d+)?) (-?\d+(?:\.\d+)?)\)$', ['x', 'y']) AS point,
           try_cast(point['x'] AS DOUBLE) AS longitude, try_cast(point['y'] AS DOUBLE) AS latitude,
           @int(populacao_censo, BIGINT) AS census_population, @int(domicilios, BIGINT) AS households,
           @number(area, DOUBLE) AS area_km2, @number(taxa_alfabetizacao, DOUBLE) AS literacy,
           @number(idade_mediana, DOUBLE) AS median_age, metro_region,
           nullif(regexp_extract(@clean(hierarquia_3), '^[1-5][ABC]?'), '') AS tier,
           string_split(@clean(hierarquia_2), ' - ')[1] AS tier_text, @clean(tier_text) AS tier_name,
           coalesce(@clean(categoria) = 'Arranjo Populacional', false) AS in_cluster, @number(ia, DOUBLE) AS attraction
    FROM municipio LEFT JOIN metro USING (id_municipio)
)
SELECT typed.*, people.population, output.gdp
FROM typed
LEFT JOIN (FROM town_years WHERE year = (SELECT max(year) FROM town_years WHERE population IS NOT NULL)) people
    USING (town_key)
LEFT JOIN (FROM town_years WHERE year = (SELECT max(year) FROM town_years WHERE gdp IS NOT NULL)) output
    USING (town_key)

-- Typed population and output per town and year.
SELECT @int(id_municipio, INT) AS town_key, @int(ano, INT) AS year, @int(populacao, BIGINT) AS population,
       @number(pib, DOUBLE) AS gdp, @number(impostos_liquidos, DOUBLE) AS net_taxes, @number(va, DOUBLE) AS value_added,
       @number(va_agropecuaria, DOUBLE) AS farming, @number(va_industria, DOUBLE) AS industry,
       @number(va_servicos, DOUBLE) AS services, @number(va_adespss, DOUBLE) AS government,
       farming + industry + services + government AS four_sectors
FROM municipio_ano

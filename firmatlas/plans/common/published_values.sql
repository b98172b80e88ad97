-- Clean statistical values, with the dash read as zero.
SELECT @clean(tabela) AS source, @int(d1c, INT) AS town_key, @clean(d2c) AS variable, @int(d3c, INT) AS year,
       @clean(d4c) AS category, @clean(d4n) AS heading, @clean(d5c) AS race, @clean(d6c) AS age_band,
       if(@clean(v) = '-', '0', @clean(v)) AS value
FROM celulas

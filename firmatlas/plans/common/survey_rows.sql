-- Every town with its first raw row of the urban survey, if it has one.
SELECT town_key, state, population, entry.*
FROM towns LEFT JOIN regic_cidades entry ON town_key = @int(codmun, INT)
QUALIFY row_number() OVER (PARTITION BY town_key ORDER BY id_linha) = 1

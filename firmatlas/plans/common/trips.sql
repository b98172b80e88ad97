-- Typed shopping trips.
SELECT id::BIGINT AS link_id, @int(mun_origem, INT) AS origin_key, @int(mun_destino, INT) AS destination,
       @number(q1, DOUBLE) AS clothing, @number(q2, DOUBLE) AS durables
FROM regic_ligacoes

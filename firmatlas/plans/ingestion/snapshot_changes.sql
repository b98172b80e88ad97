WITH versions AS (
    SELECT mes AS month, entity, nome, count(*) AS deliveries,
           first(conteudo ORDER BY recebido_em, id_arquivo) AS earliest,
           last(conteudo ORDER BY recebido_em, id_arquivo) AS latest
    FROM delivered_files WHERE entity IS NOT NULL GROUP BY ALL
)
SELECT month, entity, count(*)::INT AS archives, @count(deliveries > 1)::INT AS redelivered,
       sum(octet_length(latest))::BIGINT AS bytes,
       coalesce(list(nome ORDER BY nome) FILTER (WHERE earliest <> latest), []) AS changed_archives,
       bool_or(earliest <> latest) AS reload
FROM versions
GROUP BY ALL

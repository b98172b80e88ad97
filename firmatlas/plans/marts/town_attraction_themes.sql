-- Each town's readable attraction indices, their rank in the state, and the places that come for each theme.
WITH indices AS (
    SELECT town_key, state, unnest(range(1, 11)) AS question,
           unnest([ia_q1, ia_q2, ia_q3, ia_q4, ia_q5, ia_q6, ia_q7, ia_q8, ia_q9, ia_q10]) AS written
    FROM survey_rows
), shares AS (
    SELECT @int(mun_origem, INT) AS origin, @int(mun_destino, INT) AS destination, unnest(range(1, 11)) AS question,
           unnest([q1, q2, q3, q4, q5, q6, q7, q8, q9, q10]) AS share
    FROM regic_ligacoes
), readable AS (
    SELECT *, @number(written, DOUBLE) AS attraction FROM indices WHERE attraction IS NOT NULL
)
SELECT town_key,
       ['vestuario_calcados', 'moveis_eletro', 'saude_baixa_media_complexidade', 'saude_alta_complexidade',
        'ensino_superior', 'atividades_culturais', 'atividades_esportivas', 'aeroporto', 'jornais',
        'transporte_coletivo'][question] AS theme,
       state, attraction,
       (SELECT 1 + count(*) FROM readable rival
        WHERE rival.question = own.question AND rival.state = own.state AND rival.attraction > own.attraction
       )::INT AS state_rank,
       (SELECT count(DISTINCT origin) FROM shares
        WHERE destination = own.town_key AND shares.question = own.question AND @number(share, DOUBLE) > 0) AS origins
FROM readable own

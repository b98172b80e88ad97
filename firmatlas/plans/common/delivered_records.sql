-- Each delivered record with its entity, extract date and fields. Bytes are decoded one by one from their hex form.
WITH decoded AS (
    SELECT id_registro AS record_id, mes AS month, arquivo AS archive, octet_length(registro) AS bytes,
           nullif(lower(regexp_extract(arquivo, '^(Empresas|Estabelecimentos)\d+\.zip$', 1) || regexp_extract(
               arquivo, '^(Simples|Cnaes|Municipios|Naturezas|Motivos|Paises|Qualificacoes)\.zip$', 1)), '') AS entity,
           [piece FOR piece IN string_split(membro, '.') IF regexp_full_match(piece, 'D\d{5}')][1] AS stamp,
           coalesce(array_to_string([chr(('0x' || pair)::INT) FOR pair IN regexp_extract_all(hex(registro), '..')], ''),
               '')
               || ';' AS text
    FROM registros_csv
), split AS (
    SELECT *, regexp_extract_all(text, '("(?:[^"]|"")*"|[^";][^;]*|);', 1) AS written FROM decoded
    WHERE entity IS NOT NULL
)
SELECT record_id, month, archive, entity, bytes,
       try_strptime((month[:4]::INT - (month[:4]::INT - stamp[2]::INT) % 10)::TEXT || stamp[3:], '%Y%m%d')::DATE
           AS extract_date,
       [nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '') FOR field IN written] AS fields,
       coalesce(array_to_string(written, ';') || ';' = text, false)
           AND len(written) = CASE entity WHEN 'estabelecimentos' THEN 30 WHEN 'empresas' THEN 7 WHEN 'simples' THEN 7
               ELSE 2 END
           AS well_formed
FROM split

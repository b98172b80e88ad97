WITH scanned AS (
    SELECT 'estabelecimentos' AS table_name, column_name, if(is_current, value, NULL) AS value
    FROM estabelecimentos UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (arquivo_origem, mes_referencia, data_referencia, ingerido_em)))
    ) JOIN months ON month = mes_referencia
    UNION ALL
    SELECT 'empresas', column_name, if(is_current, value, NULL)
    FROM empresas UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (arquivo_origem, mes_referencia, data_referencia, ingerido_em)))
    ) JOIN months ON month = mes_referencia
), joined_up AS (
    -- A replacement consumes the character after the separators, so it runs twice to reach every gap.
    SELECT *, regexp_replace(regexp_replace(value, '(\d)[./\s\v-]+(\d)', '\1\2', 'g'), '(\d)[./\s\v-]+(\d)', '\1\2',
        'g') AS digits,
           regexp_replace(regexp_replace(upper(value), '([0-9A-Z])[./-]+([0-9A-Z])', '\1\2', 'g'),
                          '([0-9A-Z])[./-]+([0-9A-Z])', '\1\2', 'g') AS words
    FROM scanned
)
SELECT table_name, column_name, regexp_matches(column_name, 'email|e_mail|tel|ddd|fax|contato') AS contact_name,
       count(value) AS filled,
       count(*) FILTER (
           WHERE regexp_matches(digits, '\d{8}') OR regexp_matches(words, '(^|[^0-9A-Z])[0-9A-Z]{12}\d\d($|[^0-9A-Z])')
       ) AS id_like,
       NOT contact_name AND id_like = 0 AS is_safe
FROM joined_up
GROUP BY table_name, column_name

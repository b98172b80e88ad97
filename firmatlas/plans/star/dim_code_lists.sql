SELECT if(list = 'naturezas', 'form', 'reason') AS dimension, try_cast(code AS INT) AS member_key,
       min(code) AS code, min(label) AS label
FROM list_rows JOIN months USING (month)
WHERE is_current AND list IN ('naturezas', 'motivos') AND regexp_full_match(code, '[0-9]+') AND member_key IS NOT NULL
GROUP BY ALL
UNION ALL
VALUES ('size', 0, '0', 'N/A'), ('size', 1, '1', 'MICRO'), ('size', 3, '3', 'PEQUENA'), ('size', 5, '5', 'DEMAIS'),
       ('status', 1, '1', 'NULA'), ('status', 2, '2', 'ATIVA'), ('status', 3, '3', 'SUSPENSA'),
       ('status', 4, '4', 'INAPTA'), ('status', 8, '8', 'BAIXADA')
UNION ALL
SELECT unnest(['form', 'reason', 'size', 'status']), -1, '-1', 'NÃO INFORMADO'

SELECT * FROM activities
UNION ALL
SELECT -1, '-1', label, '-1', label, '-1', label, '-1', label, '-1', label FROM (SELECT 'NÃO INFORMADO' AS label)

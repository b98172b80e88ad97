-- The companies of the current month.
SELECT c.*, CASE size_code WHEN 0 THEN 'N/A' WHEN 1 THEN 'MICRO' WHEN 3 THEN 'PEQUENA' WHEN 5 THEN 'DEMAIS'
                 ELSE 'NÃO INFORMADO' END AS size_label
FROM stage_companies c JOIN months USING (month)
WHERE is_current

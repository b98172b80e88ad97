-- One entry per list, month and code.
SELECT list, month, code, min(label) AS label FROM list_rows WHERE code IS NOT NULL GROUP BY ALL

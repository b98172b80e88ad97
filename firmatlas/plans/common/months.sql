-- Each month of the registry, with its as-of date and its neighbours in the series.
SELECT mes_referencia AS month, max(data_referencia) AS as_of,
       min(ingerido_em) AS first_loaded, max(ingerido_em) AS last_loaded,
       lag(mes_referencia) OVER series AS previous_month, lead(mes_referencia) OVER series AS next_month,
       row_number() OVER series AS month_index, next_month IS NULL AS is_current
FROM estabelecimentos
GROUP BY mes_referencia
WINDOW series AS (ORDER BY mes_referencia)

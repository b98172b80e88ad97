WITH arrivals AS (
    SELECT month, row_number() OVER (ORDER BY first_loaded, month)::INT AS run_order,
           month IN (SELECT mes_referencia FROM empresas) AND month IN (SELECT mes_referencia FROM simples)
               AND month IN (SELECT month FROM check_conversion_loss
                   WHERE column_name = 'dat_inicio_atividade' AND status <> 'error')
               AS published
    FROM months
), runs AS (
    SELECT *, max(if(published, month, NULL)) OVER (ORDER BY run_order) AS current_month_after FROM arrivals
)
SELECT r.month, run_order, if(current_month_after > r.month, 'backfill', 'current') AS mode, published,
       count(s.month) AS summary_rows, coalesce(sum(sites), 0)::BIGINT AS sites,
       coalesce(sum(actives), 0)::BIGINT AS actives,
       current_month_after
FROM runs r LEFT JOIN fact_monthly_summary s ON s.month = r.month AND published
GROUP BY ALL

WITH mix AS (
    SELECT state, size_label, if(in_mei, 'mei', if(in_simples, 'simples', 'neither')) AS regime, count(*) AS actives
    FROM current_sites WHERE is_active GROUP BY ALL
)
SELECT state, size_label, regime, actives, @rounded_ratio(100 * actives, in_state, 1) AS state_pct
FROM (SELECT *, sum(actives) OVER (PARTITION BY state) AS in_state FROM mix)

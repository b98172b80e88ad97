WITH dates AS (
    SELECT unnest(['start', 'status', 'special']) AS field, unnest([start_date, status_date, special_date]) AS d
    FROM current_sites
    UNION ALL
    SELECT unnest(['simples', 'mei']), unnest([simples_opt_in, mei_opt_in]) FROM stage_tax_regime
), banded AS (
    SELECT field, CASE WHEN d <= as_of THEN 'past' WHEN d - as_of = 1 THEN 'next_day'
                       WHEN field IN ('simples', 'mei') AND year(d - 1) <= year(as_of) THEN 'next_january'
                           ELSE 'beyond' END AS band
    FROM dates JOIN months ON is_current WHERE d IS NOT NULL
)
SELECT 'RN-13' AS rule, field || ':' || band AS breakdown, count(*) AS evaluated, @count(band = 'beyond') AS violations
FROM banded
GROUP BY ALL

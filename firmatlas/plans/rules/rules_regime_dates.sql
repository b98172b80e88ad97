WITH founded AS (
    SELECT root, min(start_date) AS start_date FROM current_sites WHERE is_head_office GROUP BY root HAVING count(*) = 1
), verdicts AS (
    SELECT [simples_exclusion < simples_opt_in, mei_exclusion < mei_opt_in, simples_opt_in < DATE '2007-07-01',
            mei_opt_in < DATE '2009-07-01', simples_opt_in < start_date, mei_opt_in < start_date] AS offends
    FROM stage_tax_regime LEFT JOIN founded USING (root)
)
SELECT rule, breakdown, count(offends[i]) AS evaluated, @count(offends[i]) AS violations
FROM (VALUES (1, 'RN-09', 'simples'), (2, 'RN-09', 'mei'), (3, 'RN-25', 'all'), (4, 'RN-26', 'all'),
             (5, 'RN-28', 'simples'), (6, 'RN-28', 'mei')) listed(i, rule, breakdown)
LEFT JOIN verdicts ON true
GROUP BY ALL

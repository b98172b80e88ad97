SELECT year(mei_opt_in)::INT AS year, count(*) AS opt_ins, @count(mei_exclusion IS NOT NULL) AS excluded
FROM stage_tax_regime
WHERE mei_opt_in IS NOT NULL
GROUP BY ALL

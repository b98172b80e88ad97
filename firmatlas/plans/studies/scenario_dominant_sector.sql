SELECT town_key, state,
       if(services_pct IS NULL, NULL, ['services', 'industry', 'farming',
           'public'][list_position(shares, list_max(shares))])
           AS dominant_sector,
       list_max(shares) AS dominant_pct, actives, density
FROM case_towns
JOIN (SELECT *, [services_pct, industry_pct, farming_pct, public_pct] AS shares FROM sector_shares) USING (town_key)

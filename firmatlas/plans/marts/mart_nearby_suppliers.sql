SELECT site_id, @masked(coalesce(trade_name, legal_name)) AS name,
       if(primary_code IN ('2071100', '4679601', '4679699'), primary_code,
          list_min([code FOR code IN secondary_codes IF code IN ('2071100', '4679601', '4679699')])) AS supplier_code,
       if(supplier_code = primary_code, 'principal', 'secundario') AS route, s.town_key, state, distance_km
FROM current_sites s JOIN town_distances d ON d.town_key = 6604806 AND d.other_key = s.town_key
WHERE is_active AND supplier_code IS NOT NULL AND distance_km <= 100

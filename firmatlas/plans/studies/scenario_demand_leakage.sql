SELECT t.town_key, t.state, t.tier, hub_key, hub_share, @count(destination IS DISTINCT FROM 0) AS destinations,
       coalesce(sum(durables) FILTER (WHERE destination = 0), 0) AS others_share,
       t.actives AS local_actives, coalesce(hub.actives, 0) AS hub_actives
FROM case_towns t
JOIN hubs h ON h.town_key = t.town_key
JOIN trips ON origin_key = t.town_key AND durables > 0
LEFT JOIN case_towns hub ON hub.town_key = h.hub_key
GROUP BY ALL

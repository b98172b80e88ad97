SELECT dimension, member, count(*) AS sites, @count(status_label = 'ATIVA') AS actives,
       sum(age::DECIMAL(8,1))::DOUBLE / count(age) AS mean_age
FROM (
    SELECT status_label, age,
           unnest(['status', 'form', 'size', 'activity_group', 'state', 'mesoregion', 'microregion']) AS dimension,
           unnest([status_label, form_name, size_label, group_name, state, mesoregion || '/' || state,
                   microregion || '/' || state]) AS member
    FROM flat_establishments
)
GROUP BY ALL

WITH flagged AS (
    SELECT site_id, NOT has_company AS no_company, NOT has_form AS no_form, activity_key = -1 AS no_activity,
           town_key = -1 AS no_town, no_company OR no_form OR no_activity OR no_town AS dropped,
           coalesce(nome_fantasia, razao_social) AS text
    FROM current_sites LEFT JOIN company_records USING (month, root)
)
SELECT site_id, if(dropped, 'dropped', 'trimmed') AS finding, no_company, no_form, no_activity, no_town,
       if(dropped, NULL, @masked(text)) AS raw_name
FROM flagged
WHERE dropped OR text[1] IN (' ', chr(160)) OR text[-1] IN (' ', chr(160))

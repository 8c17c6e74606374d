SELECT document_id, country, lower(entity.name) AS term
FROM (SELECT document_id, country, unnest(entities) AS entity FROM {{uncommented_pledges}})
WHERE entity.salience > 0 AND isfinite(entity.salience) AND regexp_full_match(entity.name, '[A-Za-z ]+')
    AND term NOT IN (SELECT code FROM code_lists WHERE list_name = 'stop_word')

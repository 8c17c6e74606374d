SELECT source, lower(word) AS term, count(*) AS n_mentions, count(DISTINCT doc_id) AS n_documents
FROM (
    SELECT doc_id, source, unnest(regexp_split_to_array(text, '[^\pL\pM\p{Nd}]+')) AS word
    FROM documents WHERE lang = 'en'
)
WHERE source IS NOT NULL AND regexp_full_match(word, '[A-Za-z]+')
    AND term NOT IN (SELECT code FROM code_lists WHERE list_name = 'stop_word')
GROUP BY ALL

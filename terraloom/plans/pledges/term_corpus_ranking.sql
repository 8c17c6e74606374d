SELECT term, count(*) AS n_mentions, count(DISTINCT document_id) AS n_documents, count(DISTINCT country) AS n_countries,
    row_number() OVER (ORDER BY n_documents DESC, term) AS term_rank
FROM {{term_mentions}}
GROUP BY term

SELECT country, term, count(*) AS frequency, count(DISTINCT document_id) AS n_documents
FROM {{term_mentions}}
GROUP BY ALL

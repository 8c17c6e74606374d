SELECT document_id, split_part(file_name, '-', 1) AS country, entities,
    regexp_replace(html, '(?s)<!--.*?-->', '', 'g') AS html
FROM pledge_documents
WHERE ends_with(file_name, 'EN.html')

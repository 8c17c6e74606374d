SELECT document_id, country,
    regexp_replace(html, '<[A-Za-z/!][^>]*>', '', 'g')
        .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&#39;', '''')
        .replace('&nbsp;', chr(160)).replace('&amp;', '&') AS plain_text,
    length(plain_text)::INTEGER AS n_chars
FROM {{uncommented_pledges}}

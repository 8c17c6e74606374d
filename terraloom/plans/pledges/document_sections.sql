WITH sections AS (
    SELECT document_id, generate_subscripts(pieces, 1)::INTEGER AS section_no,
        regexp_extract(unnest(pieces), '(?is)^(.*?)(?:</h3\s*>(.*))?$', ['heading', 'body']) AS section
    FROM (SELECT *, regexp_split_to_array(html, '(?i)<h3([\s/][^>]*)?>')[2:] AS pieces FROM {{uncommented_pledges}})
),
cleaned AS (
    SELECT *, [
            regexp_replace(coalesce(part, ''), '<[A-Za-z/!][^>]*>', '', 'g')
                .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&#39;', '''')
                .replace('&nbsp;', chr(160)).replace('&amp;', '&').regexp_replace('[ \t\r\n]+', ' ', 'g').trim(' ')
            FOR part IN [section.heading, section.body]
        ] AS parts
    FROM sections
)
SELECT document_id, section_no, parts[1] AS heading, parts[2] AS section_text FROM cleaned

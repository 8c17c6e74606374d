WITH visible AS (
    SELECT document_id, html
        .regexp_replace(
            '(?is)<!--.*?-->|<head[\s/>].*?</head\s*>|<script[\s/>].*?</script\s*>|<style[\s/>].*?</style\s*>', '', 'g')
        .regexp_replace('(?i)</?(a|b|i|em|strong|span|sub|sup)([\s/][^>]*)?>', '', 'g')
        .regexp_replace('<[A-Za-z/!][^>]*>', '.', 'g')
        .replace('&#39;', '''').replace('’', '''')
        .regexp_replace('&(lt|gt|quot|nbsp|amp|copy);', ' ', 'g').lower() AS text
    FROM pledge_documents WHERE ends_with(file_name, 'EN.html')
),
tokens AS (
    SELECT document_id, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (SELECT *, regexp_extract_all(text, '[\pL\p{Nd}]+([''-][\pL\p{Nd}]+)*|[.,;:!?]') AS found FROM visible)
),
words AS (
    SELECT *, regexp_full_match(word, '[.,;:!?]|but') AS is_end,
        count(*) FILTER (is_end) OVER in_order AS clause_no, lead(word, 1, '') OVER in_order AS next_word
    FROM tokens WINDOW in_order AS (PARTITION BY document_id ORDER BY place) QUALIFY NOT is_end
),
opinions AS (
    SELECT document_id, clause_no, place, polarity * pow(-1, count(*) FILTER (reverses AND next_word <> 'only') OVER (
        PARTITION BY document_id, clause_no ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS weight
    FROM words JOIN opinion_words USING (word) QUALIFY isfinite(weight) AND weight <> 0
),
terms AS (
    SELECT DISTINCT document_id, term, regexp_extract_all(term, '[a-z]+') AS phrase
    FROM {{term_mentions}} WHERE trim(term) <> ''
),
occurrences AS (
    SELECT document_id, term, clause_no, place - word_no AS start, list(place) AS places
    FROM (SELECT *, unnest(phrase) AS word, generate_subscripts(phrase, 1) AS word_no FROM terms)
    JOIN words USING (document_id, word)
    GROUP BY ALL HAVING count(*) = max(len(phrase))
),
named AS (SELECT document_id, term, clause_no, flatten(list(places)) AS taken FROM occurrences GROUP BY ALL)
SELECT document_id, term, count(DISTINCT clause_no) AS n_clauses,
    count(weight) FILTER (NOT list_contains(taken, place)) AS n_opinions,
    avg(weight) FILTER (NOT list_contains(taken, place)) AS score
FROM terms LEFT JOIN named USING (document_id, term) LEFT JOIN opinions USING (document_id, clause_no)
GROUP BY ALL

WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS n FROM (SELECT DISTINCT document_id, term FROM {{term_mentions}})
)
SELECT a.term AS term_a, b.term AS term_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b, n_both / n_b AS p_a_given_b,
    n_both / n_a AS p_b_given_a, least(p_a_given_b, p_b_given_a) AS strength
FROM held a JOIN held b USING (document_id)
WHERE a.term < b.term
GROUP BY a.term, b.term, a.n, b.n

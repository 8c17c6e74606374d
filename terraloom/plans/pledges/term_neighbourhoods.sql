WITH RECURSIVE strong AS (
    SELECT unnest([term_a, term_b]) AS term, unnest([term_b, term_a]) AS other FROM {{term_links}} WHERE strength > 0.5
),
reach(origin, term) AS (
    SELECT DISTINCT term, term FROM {{term_mentions}}
    UNION
    SELECT origin, other FROM reach JOIN strong USING (term)
)
SELECT origin AS term, min(reach.term) AS neighbourhood, count(*) AS n_terms,
    (SELECT count(*) FROM strong WHERE strong.term = origin) AS n_links
FROM reach
GROUP BY origin

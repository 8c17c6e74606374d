SELECT (row_number() OVER (ORDER BY strength DESC, term_a, term_b))::INTEGER AS link_rank,
    term_a, term_b, n_both, strength
FROM {{term_links}}
WHERE strength < 1
QUALIFY link_rank <= 20

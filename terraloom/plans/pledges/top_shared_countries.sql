SELECT (row_number() OVER (ORDER BY n_shared DESC, country_a, country_b))::INTEGER AS pair_rank, *
FROM (
    SELECT a.country AS country_a, b.country AS country_b, count(*) AS n_shared,
        list(term ORDER BY term) AS shared_terms
    FROM {{country_term_counts}} a JOIN {{country_term_counts}} b USING (term)
    WHERE a.country < b.country
    GROUP BY ALL
)
QUALIFY pair_rank <= 20

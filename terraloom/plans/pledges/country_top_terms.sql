SELECT country, (row_number() OVER (PARTITION BY country ORDER BY frequency DESC, term))::INTEGER AS term_rank,
    term, frequency
FROM {{country_term_counts}}
QUALIFY term_rank <= 20

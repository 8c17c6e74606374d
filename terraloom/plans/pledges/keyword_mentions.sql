SELECT term AS keyword,
    (row_number() OVER (PARTITION BY term ORDER BY frequency DESC, country))::INTEGER AS country_rank,
    country, frequency
FROM {{country_term_counts}}
WHERE term IN ('agriculture', 'landscape', 'restoration', 'trees')
QUALIFY country_rank <= 20

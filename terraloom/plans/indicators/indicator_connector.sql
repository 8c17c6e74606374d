SELECT edition_id, indicator, iso3, make_date(obs_year, 1, 1)::TIMESTAMP AS year_start, country, value, label AS units
FROM {{country_values}} JOIN code_lists ON list_name = 'indicator' AND code = indicator
WHERE country NOT IN (SELECT code FROM code_lists WHERE list_name = 'aggregate')

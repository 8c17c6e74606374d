SELECT country_code, region, census_year, code AS industry_code, iso3, label AS industry,
    100 * count(*) FILTER (persons.industry_code = code) AS employed, count(*) AS sample_size
FROM {{census_persons}} persons, code_lists
WHERE list_name = 'census_industry'
GROUP BY ALL

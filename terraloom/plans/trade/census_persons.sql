SELECT line[1:3] AS country_code, TRY_CAST(line[4:7] AS INTEGER) AS census_year, line[8:16] AS region,
    line[17:19] AS industry_code, country.label AS iso3, industry.targets
FROM {{landed_lines}}
JOIN code_lists country ON country.list_name = 'census_country' AND country.code = line[1:3]
JOIN code_lists industry ON industry.list_name = 'census_industry' AND industry.code = line[17:19]
WHERE starts_with(file_path, 'census/') AND regexp_matches(line, '^\d{19}')

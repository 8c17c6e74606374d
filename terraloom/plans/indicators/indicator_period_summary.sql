SELECT edition_id, iso3, indicator,
    if(indicator IN ('renewable_share', 'imports', 'industry_value'), 'change', 'level') AS measure,
    if(measure = 'change', min(obs_year) || '-', '') || max(obs_year) AS years,
    CASE WHEN measure = 'level' THEN last(value ORDER BY obs_year)
        WHEN count(*) > 1 THEN last(value ORDER BY obs_year) - first(value ORDER BY obs_year) END AS value
FROM {{country_values}}
WHERE obs_year BETWEEN 2000 AND 2015
GROUP BY edition_id, iso3, indicator

SELECT * EXCLUDE (first_year)
FROM {{yearly_series}}
WHERE indicator IN ('gdp', 'co2_territorial', 'co2_consumption') AND obs_year >= 2000
    AND greatest(obs_year, first_year) <= if(indicator = 'co2_consumption', 2014, 2015)
QUALIFY bool_or(indicator = 'co2_territorial') OVER (PARTITION BY edition_id, iso3)

SELECT edition_id, iso3, obs_year, country, max(value) FILTER (indicator = 'co2_territorial') AS territorial,
    max(value) FILTER (indicator = 'co2_consumption') AS consumption, territorial / nullif(consumption, 0) AS ratio
FROM {{country_values}}
WHERE indicator IN ('co2_territorial', 'co2_consumption') AND obs_year >= 2000
GROUP BY edition_id, iso3, obs_year, country

WITH changes AS (SELECT * FROM {{yearly_series}} WHERE pct_change IS NOT NULL)
SELECT edition_id, iso3, co2.indicator AS basis, obs_year, co2.pct_change AS co2_change, gdp.pct_change AS gdp_change,
    (1 - co2_change) * (1 + gdp_change) - co2_change + gdp_change AS divergence
FROM changes co2 JOIN changes gdp USING (edition_id, iso3, obs_year)
WHERE gdp.indicator = 'gdp'
    AND obs_year <= CASE co2.indicator WHEN 'co2_territorial' THEN 2015 WHEN 'co2_consumption' THEN 2014 END

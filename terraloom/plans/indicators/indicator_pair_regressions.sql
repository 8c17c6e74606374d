WITH used AS {{country_values}}
SELECT edition_id, obs_year, x.indicator AS indicator_x, y.indicator AS indicator_y, count(*) AS n_countries,
    CASE WHEN count(DISTINCT x.value) > 1 AND count(DISTINCT y.value) > 1
        THEN regr_r2(y.value, x.value) END AS r_squared
FROM used x JOIN used y USING (edition_id, obs_year, iso3)
WHERE x.indicator <= y.indicator
GROUP BY ALL

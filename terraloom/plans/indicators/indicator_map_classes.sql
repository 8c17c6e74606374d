WITH used AS {{country_values}},
legends AS (
    SELECT edition_id, indicator, quantile_cont(value, [0.2, 0.4, 0.6, 0.8]) AS breaks, min(value) AS low,
        max(value) AS high
    FROM used GROUP BY ALL
)
SELECT edition_id, indicator, iso3, obs_year, value,
    len([edge FOR edge IN breaks IF edge <= value + 1e-13 * abs(value)])::INTEGER AS quintile_class,
    CASE WHEN high = low THEN 0 ELSE least(floor(5 * (value - low) / (high - low)), 4) END::INTEGER AS interval_class,
    CASE WHEN value BETWEEN 0 AND 100 THEN least(floor(value / 20), 4) END::INTEGER AS fixed_class
FROM used JOIN legends USING (edition_id, indicator)

WITH mapped AS (
    SELECT feature_id, iso3, region, sum(trade_value) AS trade_value, sum(co2) AS co2
    FROM geo_features JOIN {{trade_downscaling}} ON iso3 = props.iso3 AND region = props.name
    WHERE layer = 'district' AND census_year = 2000
    GROUP BY ALL
),
ranges AS (SELECT iso3, min(trade_value) AS low, max(trade_value) AS high FROM mapped GROUP BY iso3)
SELECT mapped.*,
    CASE WHEN high = low THEN 0 ELSE least(floor(5 * (trade_value - low) / (high - low)), 4) END::INTEGER AS trade_class
FROM mapped JOIN ranges USING (iso3)

WITH points AS (
    SELECT DISTINCT props.name AS mkt_name, longitude, latitude
    FROM geo_features WHERE layer = 'market' AND isfinite(longitude) AND isfinite(latitude)
)
SELECT adm0_name, adm1_name, mkt_name, mp_year, longitude, latitude,
    nullif(count(*) FILTER (alert = 'white'), 0) AS white, nullif(count(*) FILTER (alert = 'yellow'), 0) AS yellow,
    nullif(count(*) FILTER (alert = 'orange'), 0) AS orange, nullif(count(*) FILTER (alert = 'red'), 0) AS red
FROM market_prices
JOIN (SELECT line_id, alert FROM {{food_price_alerts}}) USING (line_id)
JOIN points USING (mkt_name)
WHERE alert IS NOT NULL AND adm0_name IS NOT NULL AND adm1_name IS NOT NULL
GROUP BY ALL

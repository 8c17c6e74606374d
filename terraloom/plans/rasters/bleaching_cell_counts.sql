SELECT props.obs_year AS obs_year, (2249 - floor(latitude / 0.04::DOUBLE))::INTEGER AS px_row,
    (4500 + floor(longitude / 0.04::DOUBLE))::INTEGER AS px_col, count(*) AS n_alerts
FROM geo_features
WHERE layer = 'bleaching' AND props.obs_year IS NOT NULL AND abs(latitude) < 90 AND abs(longitude) < 180
GROUP BY ALL

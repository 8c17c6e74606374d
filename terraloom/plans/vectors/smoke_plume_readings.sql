WITH readings AS (
    SELECT location, utc, value, longitude AS x, latitude AS y
    FROM {{measured_readings}} WHERE parameter = 'pm25' AND isfinite(longitude) AND isfinite(latitude)
    QUALIFY row_number() OVER (PARTITION BY location, utc ORDER BY file_date, line_id) = 1
),
points AS (SELECT DISTINCT x, y FROM readings),
outlines AS (SELECT * FROM {{polygon_edges}} WHERE layer = 'smoke')
SELECT feature_id, count(*) AS n_readings, count(DISTINCT location) AS n_locations, avg(value) AS mean_value,
    max(value) AS max_value
FROM {{covered_points}} JOIN geo_features USING (feature_id) JOIN readings USING (x, y)
WHERE utc BETWEEN props.start_ts AND props.end_ts
GROUP BY feature_id

SELECT location, unnest(generate_series(DATE '2017-12-22', DATE '2017-12-31', INTERVAL 1 DAY))::DATE AS missing_date
FROM (SELECT DISTINCT location FROM air_readings WHERE location IS NOT NULL)
EXCEPT
SELECT location, utc::DATE FROM air_readings

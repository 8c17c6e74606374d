SELECT location, city, country, parameter, utc, value, latitude, longitude, file_date
FROM {{located_readings}}
WHERE utc >= file_date - INTERVAL 10 DAY
QUALIFY row_number() OVER (PARTITION BY location, city, country, parameter, utc ORDER BY file_date, line_id) = 1

SELECT *
FROM (
    SELECT line_id, parameter, location, utc, file_date = (SELECT max(file_date) FROM air_readings) AS is_new
    FROM {{distinct_readings}}
)
QUALIFY row_number() OVER (PARTITION BY parameter ORDER BY is_new DESC, utc DESC, line_id) <= 10000

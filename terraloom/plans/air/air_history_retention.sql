SELECT line_id, parameter, location, utc, value
FROM {{distinct_readings}}
WHERE utc >= TIMESTAMP '2017-11-17'
QUALIFY row_number() OVER (PARTITION BY parameter ORDER BY utc DESC, line_id) <= 10000

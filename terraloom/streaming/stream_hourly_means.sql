SELECT country, parameter, date_trunc('hour', utc) AS hour_start, count(*) AS n_readings,
    avg(value) AS mean_value, max(value) AS max_value
FROM (
    SELECT * FROM {{measured_readings}}
    WHERE country IS NOT NULL AND utc >= file_date - INTERVAL 10 DAY
    QUALIFY row_number() OVER (PARTITION BY country, location, parameter, utc ORDER BY file_date, line_id) = 1
)
GROUP BY ALL

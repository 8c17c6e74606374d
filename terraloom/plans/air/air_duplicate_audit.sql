SELECT line_id, first_value(line_id) OVER arrival AS first_line_id,
    (row_number() OVER arrival)::INTEGER AS copy_no, count(*) OVER copies AS n_copies,
    count(DISTINCT CASE WHEN isfinite(value) THEN value + 0 END) OVER copies > 1 AS conflicting
FROM air_readings
WHERE utc IS NOT NULL
WINDOW copies AS (
        PARTITION BY coalesce(location, ''), coalesce(city, ''), coalesce(country, ''), coalesce(parameter, ''), utc
    ),
    arrival AS (copies ORDER BY file_date, line_id)
QUALIFY n_copies > 1

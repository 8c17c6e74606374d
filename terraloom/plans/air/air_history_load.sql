SELECT replace(
        concat_ws('_', location, city, country, parameter, strftime(utc, '%Y-%m-%dT%H:%M:%S.%gZ')), '''', '&#8217'
    ) AS unique_id,
    utc, value, parameter, location, city, country, unit, latitude, longitude
FROM {{located_readings}}
WHERE utc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY file_date, line_id) = 1

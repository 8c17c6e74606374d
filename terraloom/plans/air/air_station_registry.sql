SELECT replace(concat_ws('_', location, city, country), '''', '&#8217') AS unique_id, location, city, country,
    round_even((latitude::DECIMAL(24, 12) * 1000000)::DOUBLE, 0) / 1000000 AS latitude,
    round_even((longitude::DECIMAL(24, 12) * 1000000)::DOUBLE, 0) / 1000000 AS longitude
FROM {{located_readings}}
QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY file_date, line_id) = 1

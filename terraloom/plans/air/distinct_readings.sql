SELECT * FROM {{measured_readings}}
QUALIFY row_number() OVER (PARTITION BY location, parameter, utc ORDER BY file_date, line_id) = 1

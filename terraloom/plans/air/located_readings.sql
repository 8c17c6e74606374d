SELECT line_id, file_date, coalesce(location, '') AS location, coalesce(city, '') AS city,
    coalesce(country, '') AS country, coalesce(parameter, '') AS parameter, utc,
    CASE WHEN isfinite(value) THEN value END AS value, coalesce(unit, '') AS unit, latitude, longitude
FROM air_readings
WHERE isfinite(latitude) AND isfinite(longitude)

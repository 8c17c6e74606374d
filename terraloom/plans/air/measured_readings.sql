SELECT * FROM air_readings
WHERE location IS NOT NULL AND parameter IS NOT NULL AND utc IS NOT NULL AND isfinite(value)

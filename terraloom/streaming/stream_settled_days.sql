WITH used AS (SELECT * FROM {{measured_readings}} WHERE utc::DATE BETWEEN file_date - 10 AND file_date)
SELECT location, parameter, utc::DATE AS obs_date, count(*) AS n_readings, min(value) AS min_value,
    max(value) AS max_value
FROM used
WHERE utc::DATE + 1 <= (SELECT max(utc) - INTERVAL 11 DAY FROM used)
GROUP BY ALL

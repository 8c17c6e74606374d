SELECT location, parameter, utc::DATE AS obs_date, count(*) AS n_readings, min(utc) AS first_utc,
    max(utc) AS last_utc, count(*) >= 3 AND max(utc) >= min(utc) + INTERVAL 10 HOUR AS accepted
FROM {{measured_readings}}
GROUP BY ALL

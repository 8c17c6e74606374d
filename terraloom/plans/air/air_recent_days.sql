SELECT country, parameter,
    (row_number() OVER (PARTITION BY country, parameter ORDER BY utc::DATE DESC))::INTEGER AS recency,
    utc::DATE AS obs_date, min(utc) AS first_utc, max(utc) AS last_utc, count(*) AS n_rows
FROM air_readings
WHERE country IS NOT NULL AND parameter IS NOT NULL AND utc IS NOT NULL
GROUP BY country, parameter, utc::DATE
QUALIFY recency <= 5

WITH instants AS (
    SELECT location, utc, count(*) AS n,
        coalesce(utc > lag(utc) OVER (PARTITION BY location ORDER BY utc) + INTERVAL 12 HOUR, true) AS opens
    FROM air_readings
    WHERE location IS NOT NULL AND utc >= file_date - INTERVAL 10 DAY
    GROUP BY location, utc
)
SELECT location, min(utc) AS first_utc, max(utc) AS last_utc, sum(n)::BIGINT AS n_rows
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY location ORDER BY utc) AS session_no FROM instants)
GROUP BY location, session_no

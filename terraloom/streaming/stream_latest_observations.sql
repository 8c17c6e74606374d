SELECT location, parameter,
    (row_number() OVER (PARTITION BY location, parameter ORDER BY utc DESC))::INTEGER AS recency,
    utc, value
FROM {{distinct_readings}}
QUALIFY recency <= 24

WITH accepted AS (
    SELECT line_id,
        row_number() OVER (PARTITION BY location, city, country, parameter, utc ORDER BY file_date) = 1 AS is_new
    FROM {{located_readings}} WHERE utc IS NOT NULL
)
SELECT file_date, count(*) AS n_rows, count(*) FILTER (is_new IS NULL) AS n_rejected,
    count(*) FILTER (is_new) AS n_new, count(*) FILTER (NOT is_new) AS n_known,
    (sum(n_new) OVER (ORDER BY file_date) - n_new)::BIGINT AS n_previous
FROM air_readings LEFT JOIN accepted USING (line_id)
GROUP BY file_date

SELECT line_id, (count(*) OVER near)::INTEGER AS n_window, avg(value) OVER near AS window_mean,
    stddev_pop(value) OVER near AS window_sd
FROM {{measured_readings}}
WINDOW near AS (PARTITION BY location, parameter ORDER BY utc, line_id ROWS BETWEEN 4 PRECEDING AND 3 FOLLOWING)

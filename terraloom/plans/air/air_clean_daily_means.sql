WITH used AS {{distinct_readings}},
members AS (
    SELECT centre.line_id AS centre, member.line_id, member.value
    FROM used centre JOIN used member USING (location, parameter)
    WHERE member.utc BETWEEN centre.utc - INTERVAL 12 HOUR AND centre.utc + INTERVAL 12 HOUR
),
windows AS (SELECT centre, avg(value) AS mean, stddev_pop(value) AS sd FROM members GROUP BY centre),
outliers AS (SELECT line_id FROM members JOIN windows USING (centre) WHERE abs(value - mean) > 3 * sd + 1e-6),
days AS (
    SELECT location, parameter, utc::DATE AS obs_date, count(*) FILTER (NOT outlier) AS n_kept,
        count(*) FILTER (outlier) AS n_outliers, avg(value) FILTER (NOT outlier) AS mean_value
    FROM (SELECT *, line_id IN (FROM outliers) AS outlier FROM used)
    GROUP BY ALL
    HAVING count(*) >= 3 AND max(utc) >= min(utc) + INTERVAL 10 HOUR
)
SELECT * FROM days QUALIFY count(*) OVER (PARTITION BY location, parameter, last_day(obs_date)) >= 15

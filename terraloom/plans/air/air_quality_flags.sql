WITH used AS {{measured_readings}},
members AS (
    SELECT centre.line_id AS centre, member.line_id, member.value
    FROM used centre JOIN used member USING (location, parameter)
    WHERE member.utc BETWEEN centre.utc - INTERVAL 12 HOUR AND centre.utc + INTERVAL 12 HOUR
),
windows AS (SELECT centre, avg(value) AS mean, stddev_pop(value) AS sd FROM members GROUP BY centre),
outliers AS (SELECT line_id FROM members JOIN windows USING (centre) WHERE abs(value - mean) > 3 * sd + 1e-6),
days AS (
    SELECT location, parameter, utc::DATE AS obs_date,
        count(*) >= 3 AND max(utc) >= min(utc) + INTERVAL 10 HOUR AS accepted
    FROM used GROUP BY ALL
),
rated AS (
    SELECT *, sum(accepted::INTEGER) OVER (PARTITION BY location, parameter, last_day(obs_date)) AS good_days
    FROM days
)
SELECT line_id, location, parameter, utc, value, line_id IN (FROM outliers) AS outlier,
    NOT accepted AS poor_day, good_days < 15 AS poor_station
FROM (SELECT *, utc::DATE AS obs_date FROM used) JOIN rated USING (location, parameter, obs_date)

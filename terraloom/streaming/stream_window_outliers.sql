WITH used AS (SELECT * FROM {{measured_readings}} WHERE utc >= file_date - INTERVAL 10 DAY),
members AS (
    SELECT centre.line_id AS centre, member.line_id, location, parameter, member.utc, member.value
    FROM used centre JOIN used member USING (location, parameter)
    WHERE member.utc BETWEEN centre.utc - INTERVAL 12 HOUR AND centre.utc + INTERVAL 12 HOUR
),
windows AS (SELECT centre, avg(value) AS mean, stddev_pop(value) AS sd FROM members GROUP BY centre)
SELECT DISTINCT line_id, location, parameter, utc, value
FROM members JOIN windows USING (centre)
WHERE abs(value - mean) > 3 * sd + 1e-6

WITH reported AS (
    SELECT file_path, f[2] || ':' || f[3] AS series, f[1] AS country, max(TRY_CAST(f[6] AS DOUBLE)) AS value
    FROM (
        SELECT file_path, string_split(line, ';') AS f FROM {{landed_lines}} WHERE starts_with(file_path, 'materials/')
    )
    WHERE len(f) = 6 AND f[5] = '2015' AND '' NOT IN (f[1], f[2], f[3])
        AND regexp_full_match(f[6], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    GROUP BY ALL
),
named AS (
    SELECT DISTINCT file_path, series, count(DISTINCT country) OVER (PARTITION BY file_path) AS n_all FROM reported
),
pairs AS (
    SELECT file_path, x.series AS series_x, y.series AS series_y, x.n_all
    FROM named x JOIN named y USING (file_path) WHERE x.series > y.series
),
points AS (
    SELECT file_path, x.series AS series_x, y.series AS series_y, country, x.value AS x, y.value AS y,
        row_number() OVER (PARTITION BY file_path, x.series, y.series ORDER BY md5(country)) <= 30 AS held_out
    FROM reported x JOIN reported y USING (file_path, country) WHERE x.series > y.series
),
fitted AS (
    SELECT *, regr_intercept(y, x) FILTER (NOT held_out) OVER fit + regr_slope(y, x) FILTER (NOT held_out) OVER fit * x
        AS predicted
    FROM points WINDOW fit AS (PARTITION BY file_path, series_x, series_y)
),
scored AS (
    SELECT file_path, series_x, series_y, count(country) AS n_countries, n_all - count(country) AS n_skipped,
        CASE WHEN n_countries >= 32 THEN list(country ORDER BY country) FILTER (held_out) END AS test_countries,
        CASE WHEN count(DISTINCT x) FILTER (NOT held_out) > 1 AND count(DISTINCT y) FILTER (held_out) > 1
            THEN 1 - avg((y - predicted) ** 2) FILTER (held_out) / var_pop(y) FILTER (held_out) END AS r_squared
    FROM pairs LEFT JOIN fitted USING (file_path, series_x, series_y)
    GROUP BY file_path, series_x, series_y, n_all
)
SELECT *, CASE WHEN r_squared < 1 AND n_skipped < 10 THEN row_number() OVER (
        PARTITION BY file_path, r_squared < 1 AND n_skipped < 10 ORDER BY r_squared DESC, series_x, series_y
    ) END::INTEGER AS fit_rank
FROM scored

WITH samples AS (
    SELECT [
            CASE WHEN regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN field::DOUBLE END
            FOR field IN string_split(line, ',')
        ] AS f,
        [0, 10, 20, 30, 50, 75, 100, 125, 150, 200, 250] || range(300, 1501, 100) || [1750] || range(2000, 5501, 500)
            AS edges
    FROM {{landed_lines}} WHERE starts_with(file_path, 'ocean/') AND regexp_matches(line, '^ *[+-]?\d+ *,')
)
SELECT TRY_CAST(f[1] AS INTEGER) AS obs_year, (89 - floor(f[2]))::INTEGER AS grid_row,
    (180 + floor(f[3]))::INTEGER AS grid_col, (len([edge FOR edge IN edges IF edge < f[4]]) - 1)::INTEGER AS depth_bin,
    count(*) AS n_samples, avg(f[5]) AS mean_ph
FROM samples
WHERE len(f) = 5 AND obs_year IS NOT NULL AND f[2] >= -90 AND f[2] < 90 AND f[3] >= -180 AND f[3] < 180
    AND f[4] > 0 AND f[4] <= 5500 AND f[5] <> -9999
GROUP BY ALL

WITH RECURSIVE levels AS (
    SELECT layer, band, 0 AS level, px_row AS out_row, px_col AS out_col, valid AS value,
        (valid IS NOT NULL)::BIGINT AS n_valid
    FROM (
        SELECT *, CASE WHEN isfinite(value) AND value IS DISTINCT FROM nodata THEN value END AS valid FROM raster_pixels
    )
    UNION ALL
    SELECT layer, band, level + 1, parent_row, parent_col,
        first(value ORDER BY value IS NULL, votes DESC, value), sum(n_valid)::BIGINT
    FROM (
        SELECT layer, band, level, floor(out_row / 2)::INTEGER AS parent_row, floor(out_col / 2)::INTEGER AS parent_col,
            value, count(*) AS votes, sum(n_valid) AS n_valid
        FROM levels WHERE level < 6 GROUP BY ALL
    )
    GROUP BY layer, band, level, parent_row, parent_col
)
SELECT * FROM levels WHERE level > 0

WITH read AS (
    SELECT *, regexp_extract(time_units, '(?i)^ *days since (\d{1,4})-(\d\d?)-(\d\d?)(\D|$)', ['y', 'm', 'd']) AS origin
    FROM raster_pixels
),
dated AS (
    SELECT *, TRY_CAST(lpad(origin.y, 4, '0') || '-' || origin.m || '-' || origin.d AS DATE)
        + CASE WHEN abs(time_offset) < 1e8 THEN TRY_CAST(trunc(time_offset) AS INTEGER) END AS grid_date
    FROM read
),
cells AS (
    SELECT layer, px_row, px_col, grid_date, dense_rank() OVER (PARTITION BY layer ORDER BY grid_date) AS step,
        avg(value) FILTER (value BETWEEN -9990 AND 1e19 AND value IS DISTINCT FROM nodata) AS mean
    FROM dated WHERE grid_date IS NOT NULL GROUP BY layer, px_row, px_col, grid_date
)
SELECT layer, px_row, px_col, own.grid_date, own.mean AS value,
    own.mean - max(recent.mean) FILTER (recent.step = own.step - 1) AS value_change,
    avg(recent.mean) AS running_mean, count(recent.mean)::INTEGER AS n_values
FROM cells own JOIN cells recent USING (layer, px_row, px_col)
WHERE own.step - recent.step BETWEEN 0 AND 2
GROUP BY layer, px_row, px_col, own.grid_date, own.mean

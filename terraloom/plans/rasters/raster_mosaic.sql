WITH placed AS (
    SELECT *, top_row + place // width AS px_row, left_col + place % width AS px_col,
        isfinite(pixel) AND pixel IS DISTINCT FROM nodata AS is_valid
    FROM (
        SELECT * EXCLUDE (pixels), unnest(pixels) AS pixel, generate_subscripts(pixels, 1) - 1 AS place FROM raster_tiles
    )
    WHERE width > 0
)
SELECT layer, px_row::INTEGER AS px_row, px_col::INTEGER AS px_col,
    last(pixel ORDER BY file_name, tile_id) FILTER (is_valid) AS value,
    last(tile_id ORDER BY file_name, tile_id) FILTER (is_valid) AS tile_id, count(*) AS n_tiles
FROM placed
WHERE px_row BETWEEN 0 AND 4499 AND px_col BETWEEN 0 AND 8999
GROUP BY layer, px_row, px_col

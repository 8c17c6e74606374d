SELECT px_row, px_col, coalesce(min(band) FILTER (value = 1), 0) AS first_band,
    [0, 0.5, 1, 1.5, 2, 2.5, 3, 5, 10, 20, 30][first_band + 1]::DOUBLE AS rise_m
FROM raster_pixels
WHERE layer = 'sea_level' AND band BETWEEN 1 AND 10
GROUP BY px_row, px_col

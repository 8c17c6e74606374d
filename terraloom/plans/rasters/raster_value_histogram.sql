SELECT layer, band, value + 0 AS value, count(*) AS n_pixels
FROM raster_pixels
WHERE isfinite(value)
GROUP BY ALL

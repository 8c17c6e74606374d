SELECT layer, band, px_row, px_col,
    CASE WHEN isfinite(value) AND value IS DISTINCT FROM nodata THEN value END AS reading,
    CASE WHEN reading BETWEEN -9990 AND 1e19 THEN reading END AS plausible,
    TRY_CAST(regexp_extract(time_units, '^days since (\d{4}-\d\d-\d\d)', 1) AS DATE)
        + TRY_CAST(trunc(time_offset) AS INTEGER) AS asset_date
FROM raster_pixels

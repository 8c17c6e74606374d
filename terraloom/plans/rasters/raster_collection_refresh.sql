SELECT layer, band, px_row, px_col, asset_date,
    (dense_rank() OVER (PARTITION BY layer ORDER BY asset_date DESC))::INTEGER AS recency, reading AS value
FROM {{cleaned_pixels}}
WHERE asset_date IS NOT NULL
QUALIFY recency <= 5

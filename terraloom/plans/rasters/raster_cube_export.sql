SELECT layer, asset_date,
    coalesce(lead(asset_date) OVER (PARTITION BY layer ORDER BY asset_date), asset_date + 31) AS period_end,
    epoch_ms(asset_date::TIMESTAMP) AS start_ms, epoch_ms(period_end::TIMESTAMP) AS end_ms, count(*) AS n_pixels,
    count(*) - count(plausible) AS n_empty, avg(plausible) AS mean_value
FROM {{cleaned_pixels}}
WHERE asset_date IS NOT NULL
GROUP BY layer, asset_date

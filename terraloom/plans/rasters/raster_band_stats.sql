SELECT layer, band, count(*) AS n_pixels, count(plausible) AS n_valid, min(plausible) AS min_value,
    avg(plausible) AS mean_value, median(plausible) AS median_value, max(plausible) AS max_value
FROM {{cleaned_pixels}}
GROUP BY ALL

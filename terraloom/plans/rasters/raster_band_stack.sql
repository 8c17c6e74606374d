SELECT px_row, px_col,
    coalesce(max(reading) FILTER (layer = 'threat_1' AND reading <= 2000000), -1) AS band_1,
    coalesce(max(reading) FILTER (layer = 'threat_2' AND reading <= 2000000), -1) AS band_2,
    coalesce(max(reading) FILTER (layer = 'threat_3' AND reading <= 2000000), -1) AS band_3
FROM {{cleaned_pixels}}
WHERE layer IN ('threat_1', 'threat_2', 'threat_3') AND band = 1
GROUP BY ALL

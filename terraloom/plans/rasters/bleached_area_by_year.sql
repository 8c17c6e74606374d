SELECT obs_year, count(*) AS n_cells,
    sum(6371 ** 2 * (sin(radians(90 - 0.04 * px_row)) - sin(radians(89.96 - 0.04 * px_row))) * radians(0.04))
        AS area_km2
FROM {{bleaching_cell_counts}}
GROUP BY ALL

WITH means AS (
    SELECT 360 * grid_row + grid_col AS cell, depth_bin, sum(n_samples * mean_ph) / sum(n_samples) AS ph
    FROM {{ocean_depth_means}} GROUP BY ALL
)
SELECT cell::INTEGER AS cell_id, (cell // 360)::INTEGER AS grid_row, (cell % 360)::INTEGER AS grid_col,
    list(coalesce(ph, -1) ORDER BY depth_bin) AS ph_by_depth
FROM range(64800) cells(cell) CROSS JOIN range(32) bins(depth_bin) LEFT JOIN means USING (cell, depth_bin)
GROUP BY cell

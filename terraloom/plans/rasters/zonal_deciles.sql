-- A square meets a polygon if the polygon covers its north-west corner or has an edge that passes through it.
WITH points AS (
    SELECT reading, -180 + 0.04::DOUBLE * px_col AS x, 90 - 0.04::DOUBLE * px_row AS y,
        -180 + 0.04::DOUBLE * (px_col + 1) AS far_x, 90 - 0.04::DOUBLE * (px_row + 1) AS far_y
    FROM {{cleaned_pixels}} WHERE layer = 'wind' AND band = 1 AND reading IS NOT NULL
),
outlines AS (SELECT * FROM {{polygon_edges}} WHERE layer = 'district'),
near AS (
    SELECT feature_id, x, y, [
            (x2 - x1) * (corner[2] - y1) - (y2 - y1) * (corner[1] - x1)
            FOR corner IN [[x, y], [far_x, y], [x, far_y], [far_x, far_y]]
        ] AS sides
    FROM points JOIN outlines
        ON x <= greatest(x1, x2) AND far_x >= least(x1, x2) AND y >= least(y1, y2) AND far_y <= greatest(y1, y2)
),
touched AS (
    SELECT feature_id, x, y FROM near WHERE list_min(sides) <= 0 AND list_max(sides) >= 0
    UNION
    SELECT * FROM {{covered_points}}
)
SELECT feature_id, props.name AS district, count(reading) AS n_pixels,
    quantile_cont(reading, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]) AS deciles
FROM geo_features LEFT JOIN (touched JOIN points USING (x, y)) USING (feature_id)
WHERE layer = 'district'
GROUP BY ALL

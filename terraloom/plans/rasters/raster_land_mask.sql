WITH pixels AS (
    SELECT *, -180 + 0.04::DOUBLE * (px_col + 0.5) AS x, 90 - 0.04::DOUBLE * (px_row + 0.5) AS y
    FROM {{cleaned_pixels}} WHERE layer = 'temperature'
),
points AS (SELECT DISTINCT x, y FROM pixels),
outlines AS (SELECT * FROM {{polygon_edges}} WHERE layer = 'district')
SELECT band, px_row, px_col, reading AS value
FROM pixels ANTI JOIN {{covered_points}} USING (x, y)

WITH files AS (
    SELECT file_path, CASE WHEN json_valid(body) THEN json_extract(body, '$.features[*]') END AS features
    FROM landed_files WHERE starts_with(file_path, 'shapes/')
),
drawn AS (
    SELECT file_path, feature_no, feature ->> '$.geometry.type' AS geometry_type,
        -row_number() OVER (ORDER BY file_path, feature_no) AS shape_id,
        CASE geometry_type WHEN 'Point' THEN [TRY_CAST(json_extract(feature, '$.geometry.coordinates') AS DOUBLE[])]
            ELSE TRY_CAST(json_extract(feature, '$.geometry.coordinates[0]') AS DOUBLE[][]) END AS ring
    FROM (
        SELECT *, unnest(features) AS feature, (generate_subscripts(features, 1) - 1)::INTEGER AS feature_no FROM files
    )
    WHERE geometry_type IN ('Point', 'Polygon')
),
strokes AS (
    SELECT shape_id, a[1] AS u1, a[2] AS v1, b[1] AS u2, b[2] AS v2
    FROM (SELECT shape_id, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b FROM drawn)
),
borders AS (SELECT * FROM {{polygon_edges}} WHERE layer = 'district'),
drawn_inside AS (
    WITH points AS (SELECT DISTINCT u1 AS x, v1 AS y FROM strokes), outlines AS (FROM borders)
    SELECT shape_id, feature_id FROM {{covered_points}} JOIN strokes ON x = u1 AND y = v1
),
district_inside AS (
    WITH points AS (SELECT DISTINCT x1 AS x, y1 AS y FROM borders),
    outlines AS (
        SELECT shape_id AS feature_id, u1 AS x1, v1 AS y1, u2 AS x2, v2 AS y2,
            min(u1) OVER (PARTITION BY shape_id) AS west, max(u1) OVER (PARTITION BY shape_id) AS east
        FROM strokes
    )
    SELECT covered.feature_id AS shape_id, borders.feature_id
    FROM {{covered_points}} covered JOIN borders ON x = x1 AND y = y1
),
crossing AS (
    SELECT shape_id, feature_id FROM strokes JOIN borders ON least(u1, u2) <= east AND greatest(u1, u2) >= west
    WHERE sign((x2 - x1) * (v1 - y1) - (y2 - y1) * (u1 - x1))
            * sign((x2 - x1) * (v2 - y1) - (y2 - y1) * (u2 - x1)) < 0
        AND sign((u2 - u1) * (y1 - v1) - (v2 - v1) * (x1 - u1))
            * sign((u2 - u1) * (y2 - v1) - (v2 - v1) * (x2 - u1)) < 0
)
SELECT file_path, feature_no, geometry_type, list_sort(list_distinct(list(feature_id))) AS district_ids
FROM drawn LEFT JOIN (FROM drawn_inside UNION FROM district_inside UNION FROM crossing) USING (shape_id)
GROUP BY ALL

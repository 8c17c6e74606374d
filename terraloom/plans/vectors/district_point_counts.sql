WITH points AS (
    SELECT longitude AS x, latitude AS y, count(*) AS n
    FROM geo_features WHERE layer = 'story' AND isfinite(longitude) AND isfinite(latitude) GROUP BY ALL
),
outlines AS (SELECT * FROM {{polygon_edges}} WHERE layer = 'district')
SELECT feature_id, props.name AS district, props.iso3 AS iso3, coalesce(sum(n), 0)::BIGINT AS n_points
FROM geo_features LEFT JOIN ({{covered_points}} covered JOIN points USING (x, y)) USING (feature_id)
WHERE layer = 'district'
GROUP BY ALL

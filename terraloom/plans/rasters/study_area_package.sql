SELECT 'pixel' AS item_kind, px_row, px_col, NULL::BIGINT AS feature_id
FROM raster_pixels
WHERE layer = 'land_cover' AND band = 1 AND value = 4 AND px_row BETWEEN 0 AND 2249 AND px_col BETWEEN 4500 AND 8999
UNION ALL
SELECT 'district', NULL, NULL, feature_id
FROM (SELECT feature_id, unnest(flatten(rings)) AS vertex FROM geo_features WHERE layer = 'district')
WHERE isfinite(vertex.x) AND isfinite(vertex.y)
GROUP BY feature_id
HAVING max(vertex.x) >= 0 AND min(vertex.x) <= 180 AND max(vertex.y) >= 0 AND min(vertex.y) <= 180

WITH rings AS (SELECT feature_id, layer, unnest(rings) AS ring FROM geo_features),
edges AS (SELECT feature_id, layer, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings)
SELECT feature_id, layer, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2, min(a.x) OVER polygon AS west,
    max(a.x) OVER polygon AS east, min(a.y) OVER polygon AS south, max(a.y) OVER polygon AS north
FROM edges
WINDOW polygon AS (PARTITION BY feature_id)

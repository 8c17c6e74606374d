-- The polygons that cover each point. The enclosing query defines distinct `points` (x, y) and `outlines`.
SELECT feature_id, x, y
FROM points JOIN outlines ON x BETWEEN west AND east AND y BETWEEN least(y1, y2) AND greatest(y1, y2)
GROUP BY ALL
HAVING count(*) FILTER ((y1 > y) <> (y2 > y) AND x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)) % 2 = 1
    OR bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1) AND x BETWEEN least(x1, x2) AND greatest(x1, x2))

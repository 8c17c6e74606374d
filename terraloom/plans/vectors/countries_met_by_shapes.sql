WITH geometries AS (
    SELECT file_path, feature ->> '$.geometry.type' AS kind, feature -> '$.geometry.coordinates' AS coordinates
    FROM (
        SELECT file_path, unnest(CASE WHEN json_valid(body) THEN json_extract(body, '$.features[*]') END) AS feature
        FROM landed_files WHERE starts_with(file_path, 'shapes/')
    )
),
members AS (
    SELECT file_path, kind, list_filter(
        CASE kind WHEN 'Point' THEN [[TRY_CAST(member AS DOUBLE[])]]
            WHEN 'LineString' THEN [TRY_CAST(member AS DOUBLE[][])]
            WHEN 'Polygon' THEN TRY_CAST(member AS DOUBLE[][][]) END,
        lambda ring: len(ring) > 0 AND len(ring[1]) > 1) AS rings
    FROM (
        SELECT file_path, replace(kind, 'Multi', '') AS kind,
            unnest(if(starts_with(kind, 'Multi'), json_extract(coordinates, '$[*]'), [coordinates])) AS member
        FROM geometries
    )
    WHERE len(rings) > 0
),
parts AS MATERIALIZED (
    SELECT *, row_number() OVER () AS part_id FROM (
        SELECT file_path, CASE kind WHEN 'Point' THEN 'points' WHEN 'Polygon' THEN 'areas' ELSE 'lines' END
            AS shape_kind, rings
        FROM members
        UNION ALL SELECT file_path, 'lines', [unnest(rings)] FROM members WHERE kind = 'Polygon'
    )
),
strokes AS (
    SELECT part_id, shape_kind, a[1] AS u1, a[2] AS v1, b[1] AS u2, b[2] AS v2
    FROM (
        SELECT *, unnest(ring) AS a, unnest(ring[2:] || if(shape_kind = 'areas', ring[:1], ring[-1:])) AS b
        FROM (SELECT part_id, shape_kind, unnest(rings) AS ring FROM parts)
    )
),
borders AS (SELECT * FROM {{polygon_edges}} WHERE layer = 'district'),
drawn_inside AS (
    WITH points AS (SELECT DISTINCT u1 AS x, v1 AS y FROM strokes), outlines AS (FROM borders)
    SELECT part_id, feature_id FROM {{covered_points}} JOIN strokes ON x = u1 AND y = v1
),
district_inside AS (
    WITH points AS (SELECT DISTINCT x1 AS x, y1 AS y FROM borders),
    outlines AS (
        SELECT part_id AS feature_id, u1 AS x1, v1 AS y1, u2 AS x2, v2 AS y2,
            min(u1) OVER (PARTITION BY part_id) AS west, max(u1) OVER (PARTITION BY part_id) AS east
        FROM strokes WHERE shape_kind = 'areas'
    )
    SELECT covered.feature_id AS part_id, borders.feature_id
    FROM {{covered_points}} covered JOIN borders ON x = x1 AND y = y1
),
touching AS (
    SELECT part_id, feature_id
    FROM strokes JOIN borders ON least(u1, u2) <= greatest(x1, x2) AND greatest(u1, u2) >= least(x1, x2)
    WHERE least(v1, v2) <= greatest(y1, y2) AND greatest(v1, v2) >= least(y1, y2)
        AND sign((x2 - x1) * (v1 - y1) - (y2 - y1) * (u1 - x1))
            * sign((x2 - x1) * (v2 - y1) - (y2 - y1) * (u2 - x1)) <= 0
        AND sign((u2 - u1) * (y1 - v1) - (v2 - v1) * (x1 - u1))
            * sign((u2 - u1) * (y2 - v1) - (v2 - v1) * (x2 - u1)) <= 0
),
met AS (
    SELECT file_path, shape_kind, count(DISTINCT feature_id) AS n_districts,
        list_sort(list_distinct(list(props.iso3))) AS countries
    FROM (FROM drawn_inside UNION FROM district_inside UNION FROM touching)
    JOIN parts USING (part_id) JOIN geo_features USING (feature_id)
    WHERE props.iso3 IS NOT NULL
    GROUP BY ALL
),
sizes AS (
    SELECT file_path, shape_kind, count(*) AS n_parts, sum(len(flatten(rings)))::BIGINT AS n_vertices
    FROM parts GROUP BY ALL
)
SELECT sizes.*, coalesce(n_districts, 0) AS n_districts, coalesce(countries, []) AS countries
FROM sizes LEFT JOIN met USING (file_path, shape_kind)

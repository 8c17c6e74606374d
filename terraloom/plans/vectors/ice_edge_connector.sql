WITH edges AS (
    SELECT props.kind || '_' || props.date_text || '_' || props.name AS uid, rings,
        if(props.kind = 'arctic', 1, -1) AS pole
    FROM geo_features
    WHERE layer = 'ice_edge' AND props.kind IN ('arctic', 'antarctic') AND uid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY feature_id) = 1
),
vertices AS (
    SELECT uid, pole, line_no, unnest(line) AS v, generate_subscripts(line, 1) - 1 AS vertex_no,
        sqrt(1 - (6356889.449 / 6378273) ** 2) AS e, sin(radians(70)) AS s
    FROM (SELECT uid, pole, unnest(rings) AS line, generate_subscripts(rings, 1) - 1 AS line_no FROM edges)
),
polar AS (
    SELECT *, if(pole = 1, degrees(atan2(v.x, 0 - v.y)) - 45, degrees(atan2(v.x, v.y))) AS turn,
        sqrt(v.x ** 2 + v.y ** 2) * tan(radians(10)) / ((1 - e * s) / (1 + e * s)) ** (e / 2)
            * sqrt(1 - (e * s) ** 2) / (6378273 * cos(radians(70))) AS t
    FROM vertices WHERE isfinite(v.x) AND isfinite(v.y)
),
converted AS (
    SELECT uid, line_no, vertex_no, if(turn <= -180, turn + 360, turn) AS longitude,
        pole * degrees(list_reduce(
            range(12)::DOUBLE[],
            lambda phi, step: pi() / 2 - 2 * atan(t * ((1 - e * sin(phi)) / (1 + e * sin(phi))) ** (e / 2))
        )) AS latitude,
        abs(longitude - lag(longitude) OVER (PARTITION BY uid, line_no ORDER BY vertex_no)) > 180 AS jumps
    FROM polar
)
SELECT uid, line_no::INTEGER AS line_no, vertex_no::INTEGER AS vertex_no,
    (count(*) FILTER (jumps) OVER (PARTITION BY uid, line_no ORDER BY vertex_no))::INTEGER AS piece, longitude, latitude
FROM converted

SELECT feature_id, TRY_CAST(regexp_extract(text, '^\d{4}-\d\d-\d\d') AS DATE) AS story_date,
    6378137 * radians(longitude) AS mercator_x, 6378137 * ln(tan(pi() / 4 + radians(latitude) / 2)) AS mercator_y
FROM {{story_date_texts}}
WHERE props.kind = 'flood' AND abs(latitude) < 90 AND abs(longitude) < 180 AND story_date > DATE '2015-01-01'

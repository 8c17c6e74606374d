SELECT strftime(file_date, '%Y%m%d_') || place AS uid, file_date, props.name AS satellite, props.start_ts AS start_ts,
    props.end_ts AS end_ts, props.amount AS density, rings
FROM (
    SELECT *, row_number() OVER (PARTITION BY file_date ORDER BY feature_id) - 1 AS place
    FROM geo_features WHERE layer = 'smoke' AND file_date BETWEEN DATE '2008-01-04' AND DATE '2017-12-31'
)
ORDER BY file_date DESC, place
LIMIT 10000

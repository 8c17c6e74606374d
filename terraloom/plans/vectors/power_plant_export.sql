SELECT props.kind AS plant_type, count(*) AS n_plants,
    flatten(list([latitude, longitude, props.amount] ORDER BY feature_id)) AS data_series
FROM geo_features
WHERE layer = 'plant' AND props.kind IS NOT NULL
    AND isfinite(latitude) AND isfinite(longitude) AND isfinite(props.amount)
GROUP BY ALL

SELECT dataset_id, name, table_name, provider, published, updated_at, coalesce(len(metadata), 0)::INTEGER AS n_metadata,
    coalesce(len(layers), 0)::INTEGER AS n_layers, coalesce(len(widgets), 0)::INTEGER AS n_widgets,
    coalesce(len(tags), 0)::INTEGER AS n_tags, english.spatial_resolution AS spatial_resolution,
    english.frequency AS frequency,
    coalesce(spatial_resolution = 'National' AND frequency = 'Annual', false) AS annual_national,
    TIMESTAMP '2018-01-01' AS snapshot_at
FROM (SELECT *, [entry FOR entry IN metadata IF entry.lang = 'en'][1] AS english FROM catalog_datasets)

WITH seen AS (
    SELECT kind, if(kind = 'tracking', coalesce(cells[2], cells[1]), cells[1]) AS dataset_id, cells[0] AS code,
        false AS bare
    FROM {{editorial_rows}}
    UNION ALL
    SELECT 'catalog', dataset_id, NULL, coalesce(len(layers), 0) = 0 FROM catalog_datasets
)
SELECT dataset_id, count(*) FILTER (kind = 'tracking') AS n_tracking, count(*) FILTER (kind = 'metadata') AS n_metadata,
    min(code) FILTER (kind = 'tracking') AS tracking_code, min(code) FILTER (kind = 'metadata') AS metadata_code,
    bool_or(kind = 'catalog') AS in_catalog, coalesce(in_catalog AND tracking_code = metadata_code, false) AS agrees,
    bool_or(bare) AS lacks_layers
FROM seen
WHERE dataset_id IS NOT NULL
GROUP BY dataset_id

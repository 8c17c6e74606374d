WITH stored AS (
    SELECT dataset_id, entry.lang AS lang, entry.description AS description,
        entry.spatial_resolution AS spatial_resolution, entry.data_type AS data_type
    FROM (SELECT dataset_id, unnest(metadata) AS entry, generate_subscripts(metadata, 1) AS place FROM catalog_datasets)
    WHERE lang IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset_id, lang ORDER BY place) = 1
),
edited AS (
    SELECT cells[1] AS dataset_id, coalesce(cells[2], 'en') AS lang, cells[3] AS description,
        cells[4] AS spatial_resolution,
        CASE WHEN coalesce(cells[5], '') = ''
                AND (cells[4] LIKE '%×%' OR cells[4] LIKE '%x%' OR cells[4] ILIKE '%grid%')
            THEN 'Raster' ELSE cells[5] END AS data_type
    FROM {{editorial_rows}}
    WHERE kind = 'metadata' AND cells[1] IN (SELECT dataset_id FROM catalog_datasets)
    QUALIFY row_number() OVER (PARTITION BY dataset_id, lang ORDER BY book_id DESC, sheet DESC, row_no DESC) = 1
)
SELECT *, 'kept' AS outcome FROM stored ANTI JOIN edited USING (dataset_id, lang)
UNION ALL
SELECT *, 'updated' FROM edited SEMI JOIN stored USING (dataset_id, lang)
UNION ALL
SELECT *, 'inserted' FROM edited ANTI JOIN stored USING (dataset_id, lang)

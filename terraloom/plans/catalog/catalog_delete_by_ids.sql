WITH tracked AS (
    SELECT max(cell) FILTER (col_no = 1) AS dataset_id, max(cell) FILTER (col_no = 2) AS new_id
    FROM sheet_cells WHERE kind = 'tracking' AND row_no > 0 GROUP BY book_id, sheet, row_no
),
listed AS (SELECT dataset_id, count(*) AS n FROM tracked WHERE dataset_id <> new_id GROUP BY dataset_id)
SELECT dataset_id,
    CASE WHEN n IS NULL THEN 'kept' WHEN stored.dataset_id IS NULL THEN 'unknown' ELSE 'deleted' END AS outcome,
    coalesce(n, 0) AS n_listed, if(outcome = 'deleted', coalesce(len(layers), 0), 0) AS n_layers_deleted
FROM catalog_datasets stored FULL JOIN listed USING (dataset_id)

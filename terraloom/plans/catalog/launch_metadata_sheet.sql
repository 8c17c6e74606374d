WITH tracked AS (
    SELECT cells[0] AS code, last(coalesce(cells[2], cells[1]) ORDER BY book_id, sheet, row_no) AS tracked_id
    FROM {{editorial_rows}} WHERE kind = 'tracking' AND coalesce(cells[2], cells[1]) IS NOT NULL
    GROUP BY ALL
),
texts AS (
    SELECT cells[0] AS code, coalesce(cells[2], 'en') AS lang, last(cells ORDER BY book_id, sheet, row_no) AS fields
    FROM {{editorial_rows}} WHERE kind = 'metadata' AND code IS NOT NULL
    GROUP BY ALL
)
SELECT code, lang, coalesce(tracked_id, fields[1]) AS dataset_id,
    CASE WHEN tracked_id IS NULL THEN 'untracked' WHEN tracked_id = fields[1] THEN 'confirmed' ELSE 'corrected' END
        AS id_status,
    fields[3] AS description, fields[4] AS spatial_resolution, fields[5] AS data_type
FROM texts LEFT JOIN tracked USING (code)

WITH named AS (
    SELECT book_id, sheet, list_distinct(list(CASE WHEN row_no = 14 AND col_no > 0 THEN lower(cell) END)) AS entities
    FROM sheet_cells WHERE kind = 'emissions' GROUP BY ALL
)
SELECT book_id, a.sheet AS sheet_with, b.sheet AS sheet_without,
    unnest([entity FOR entity IN a.entities IF NOT list_contains(b.entities, entity)]) AS entity
FROM named a JOIN named b USING (book_id)

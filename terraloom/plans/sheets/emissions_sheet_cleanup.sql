WITH cells AS (SELECT * FROM {{numeric_cells}} WHERE kind = 'emissions'),
body AS (
    SELECT * FROM cells WHERE row_no > 14 AND col_no > 0
    QUALIFY dense_rank() OVER (PARTITION BY book_id, sheet ORDER BY row_no DESC) > 2
        AND dense_rank() OVER (PARTITION BY book_id, sheet ORDER BY col_no DESC) > 3
)
SELECT book_id, sheet, row_no, col_no, entity, TRY_CAST(label AS INTEGER) AS obs_year, number AS value
FROM body
JOIN (SELECT book_id, sheet, col_no, cell AS entity FROM cells WHERE row_no = 14) USING (book_id, sheet, col_no)
JOIN (SELECT book_id, sheet, row_no, cell AS label FROM cells WHERE col_no = 0) USING (book_id, sheet, row_no)
WHERE number IS NOT NULL AND regexp_full_match(label, '\d{4}')

WITH cells AS (SELECT * FROM {{numeric_cells}} WHERE kind = 'wide'),
texts AS (
    SELECT book_id, sheet, col_no, cell, number, count(*) AS n, min(row_no) AS first_row
    FROM cells WHERE row_no > 0 AND cell <> '..' GROUP BY ALL
)
SELECT book_id, sheet, col_no, heading AS "header", coalesce(sum(n), 0)::BIGINT AS n_values, count(cell) AS n_distinct,
    CASE WHEN count(cell) = 0 THEN 'empty' WHEN count(cell) = count(number) THEN 'numeric' ELSE 'string' END
        AS column_type,
    CASE WHEN column_type = 'numeric' THEN min(number) END AS min_value,
    CASE WHEN column_type = 'numeric' THEN max(number) END AS max_value,
    CASE WHEN column_type = 'string' THEN list(cell ORDER BY first_row) END AS categories
FROM (SELECT book_id, sheet, col_no, cell AS heading FROM cells WHERE row_no = 0)
LEFT JOIN texts USING (book_id, sheet, col_no)
GROUP BY book_id, sheet, col_no, heading

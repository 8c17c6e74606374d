WITH cells AS (SELECT * FROM {{numeric_cells}} WHERE kind = 'wide'),
headers AS (SELECT book_id, sheet, cell AS heading, min(col_no) AS col_no FROM cells WHERE row_no = 0 GROUP BY ALL),
years AS (
    SELECT DISTINCT book_id, sheet, right(heading, 4) AS year_text
    FROM headers WHERE regexp_full_match(heading, '(yr|pop)_\d{4}')
)
SELECT book_id, sheet, row_no, make_date(year_text::INTEGER, 1, 1) AS period_start,
    max(cell) FILTER (heading = 'country') AS country, max(cell) FILTER (heading = 'iso') AS iso,
    max(number) FILTER (heading = 'yr_' || year_text) AS yr_data,
    max(number) FILTER (heading = 'pop_' || year_text) AS pop_data
FROM cells JOIN years USING (book_id, sheet) LEFT JOIN headers USING (book_id, sheet, col_no)
WHERE row_no > 0
GROUP BY ALL

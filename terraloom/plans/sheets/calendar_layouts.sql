WITH cells AS (SELECT * FROM {{numeric_cells}} WHERE kind = 'calendar'),
markers AS (
    SELECT book_id, sheet, row_no AS m, col_no AS c FROM cells WHERE cell = 'Irrigated crops'
    QUALIFY row_number() OVER (PARTITION BY book_id, sheet ORDER BY row_no, col_no) = 1
)
SELECT book_id, sheet, m, c,
    min(row_no) FILTER (col_no = c AND row_no > m AND starts_with(cell, 'Harvested')) AS h,
    min(row_no) FILTER (col_no = c AND starts_with(cell, 'Narrative')) AS n,
    map_from_entries(list(([row_no, col_no], cell))) AS texts,
    map_from_entries(list(([row_no, col_no], number))) AS numbers
FROM cells JOIN markers USING (book_id, sheet)
GROUP BY ALL
HAVING h IS NOT NULL

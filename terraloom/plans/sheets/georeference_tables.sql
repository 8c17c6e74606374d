WITH keyed AS (
    SELECT book_id, sheet, min(col_no) FILTER (cell = 'iso') AS code_col,
        min(col_no) FILTER (cell = 'country') AS name_col
    FROM sheet_cells WHERE kind = 'wide' AND row_no = 0 AND cell IN ('iso', 'country')
    GROUP BY ALL
),
table_rows AS (
    SELECT book_id, sheet, row_no, if(code_col IS NULL, 'name', 'code') AS matched_by,
        max(cell) FILTER (col_no = coalesce(code_col, name_col)) AS source_key
    FROM sheet_cells JOIN keyed USING (book_id, sheet)
    WHERE kind = 'wide' AND row_no > 0 AND cell IS NOT NULL
    GROUP BY ALL
),
by_name AS (SELECT spelling, min(iso3) AS named FROM {{country_spellings}} GROUP BY ALL)
SELECT table_rows.*, iso3, name AS country_name
FROM table_rows
LEFT JOIN by_name ON spelling = replace(replace(lower(source_key), ' ', ''), '’', '''')
LEFT JOIN countries ON iso3 = if(matched_by = 'code', source_key, named)

SELECT kind, book_id, sheet, row_no, map_from_entries(list((col_no, cell))) AS cells
FROM sheet_cells
WHERE kind IN ('tracking', 'metadata') AND row_no > 0
GROUP BY ALL

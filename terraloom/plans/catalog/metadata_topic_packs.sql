SELECT cells[0] AS code, code[:3] AS topic, bool_or(kind = 'metadata') AS written,
    last(cells[3] ORDER BY book_id, sheet, row_no) FILTER (kind = 'metadata') AS description
FROM {{editorial_rows}}
WHERE code IS NOT NULL
GROUP BY code
HAVING bool_or(kind = 'tracking')

SELECT file_path, ((line_no - 1) // 3)::INTEGER AS record_no, list(line ORDER BY line_no)[1] AS name,
    list(line ORDER BY line_no)[2] AS code
FROM {{landed_lines}}
WHERE starts_with(file_path, 'codes/')
GROUP BY ALL
HAVING count(*) >= 2

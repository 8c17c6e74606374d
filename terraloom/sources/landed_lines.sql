SELECT file_path, modified_at, line_no::INTEGER AS line_no, line
FROM (
    SELECT file_path, modified_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no, len(lines) AS n
    FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS lines FROM landed_files)
)
WHERE line_no < n OR line <> ''

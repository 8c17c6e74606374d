WITH codes AS (SELECT code, list_pos FROM code_lists WHERE list_name = 'monitored'),
assigned AS (
    SELECT code, file_path, modified_at, size_bytes
    FROM landed_files JOIN codes ON contains(file_path, replace(code, '.', '_'))
    WHERE NOT ends_with(file_path, '/')
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY list_pos, code) = 1
)
SELECT code, count(file_path) AS n_objects, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
    max(modified_at) AS last_modified, last(file_path ORDER BY modified_at, file_path) AS latest_path
FROM codes LEFT JOIN assigned USING (code)
GROUP BY code

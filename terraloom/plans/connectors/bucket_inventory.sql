WITH totals AS (
    SELECT CASE WHEN contains(file_path, '/') THEN split_part(file_path, '/', 1) ELSE '' END AS folder,
        CASE WHEN contains(split_part(file_path, '/', -1), '.') THEN split_part(file_path, '.', -1) ELSE '' END
            AS file_type,
        count(*) AS n_objects, sum(size_bytes)::BIGINT AS total_bytes, max(modified_at) AS last_modified,
        last(file_path ORDER BY modified_at, file_path) AS latest_path
    FROM landed_files WHERE NOT ends_with(file_path, '/')
    GROUP BY ALL
)
SELECT * EXCLUDE (step),
    printf('%.1f %s', round(total_bytes / 1024 ** step, 1), ['B', 'KB', 'MB', 'GB', 'TB', 'PB'][step + 1]) AS total_size
FROM (SELECT *, least(floor(log2(greatest(total_bytes, 1)) / 10), 5)::INTEGER AS step FROM totals)

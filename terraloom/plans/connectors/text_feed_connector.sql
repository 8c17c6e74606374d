WITH chosen AS (
    SELECT split_part(file_path, '/', 2) AS feed, max(file_path) AS file_path
    FROM landed_files WHERE regexp_full_match(file_path, 'feeds/[^/]*/[^/]*V4[^/]*\.txt')
    GROUP BY ALL
),
split AS (
    SELECT feed, file_path, line_no, regexp_extract_all(line, '[^ \t]+') AS fields
    FROM chosen JOIN {{landed_lines}} USING (file_path)
    WHERE regexp_full_match(line, '[ \t]*([+-]?\d+[ \t]+){3}[^ \t]+[ \t]*')
),
dated AS (
    SELECT *, try(make_date(fields[1]::INTEGER, fields[2]::INTEGER, fields[3]::INTEGER)) AS obs_date FROM split
    WHERE obs_date BETWEEN DATE '1868-02-07' AND DATE '9999-12-31'
    QUALIFY row_number() OVER (PARTITION BY feed, obs_date ORDER BY line_no) = 1
)
SELECT feed, obs_date, feed || '_' || obs_date AS uid,
    CASE WHEN regexp_full_match(fields[4], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN fields[4]::DOUBLE END AS value,
    split_part(file_path, '/', 3) AS file_name
FROM dated
QUALIFY row_number() OVER (PARTITION BY feed ORDER BY obs_date DESC) <= 1000000

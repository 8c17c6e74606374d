-- A line break or comma separates only where an even number of quotes precedes it.
WITH marked AS (
    SELECT file_path, array_to_string([
            CASE WHEN i % 2 = 1 THEN replace(regexp_replace(part, '\r?\n', chr(30), 'g'), ',', chr(31)) ELSE part END
            FOR part, i IN string_split(body, '"')
        ], '"') AS text
    FROM landed_files WHERE starts_with(file_path, 'investments/')
),
records AS (
    SELECT file_path, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
    FROM (SELECT file_path, string_split(text, chr(30)) AS records FROM marked)
),
split AS (
    SELECT *, [
            nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN string_split(record, chr(31))
        ] AS fields
    FROM records WHERE record_no > 1
)
SELECT file_path, record_no, fields[1] AS project_id, fields[2] AS recipient_iso3, fields[3] AS recipient,
    fields[4] AS title, fields[5] AS flow,
    CASE WHEN regexp_full_match(fields[6], ' *[+-]?\d+ *') THEN TRY_CAST(fields[6] AS INTEGER) END AS obs_year,
    CASE WHEN regexp_full_match(fields[7], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN fields[7]::DOUBLE END
        AS usd_current
FROM split
WHERE len(fields) = 7

WITH split AS (
    SELECT file_path, line_no, string_split(line || repeat(chr(9), 9), chr(9)) AS fields
    FROM {{landed_lines}} WHERE starts_with(file_path, 'tsunami/') AND line_no > 1 AND line <> ''
),
typed AS (
    SELECT *, [CASE WHEN f = '' AND i BETWEEN 3 AND 7 THEN '1' ELSE f END FOR f, i IN fields] AS filled,
        [CASE WHEN regexp_full_match(f, ' *[+-]?\d+ *') THEN TRY_CAST(f AS BIGINT) END FOR f IN filled] AS whole,
        [CASE WHEN regexp_full_match(f, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN f::DOUBLE END
            FOR f IN filled] AS numbers
    FROM split
)
SELECT file_path, line_no, whole[1] AS event_id,
    CASE WHEN whole[2] BETWEEN 1 AND 9999 AND whole[5] BETWEEN 0 AND 23 AND whole[6] BETWEEN 0 AND 59
            AND trunc(numbers[7]) BETWEEN 0 AND 59
        THEN try(make_date(whole[2], whole[3], whole[4]))
            || printf(' %02d:%02d:%02d', whole[5], whole[6], trunc(numbers[7])::INTEGER)
    END AS event_time,
    nullif(fields[8], '') AS country, numbers[9] AS max_height
FROM typed

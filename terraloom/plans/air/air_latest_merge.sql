WITH pages AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.results[*]') END AS results
    FROM landed_files WHERE starts_with(file_path, 'latest/')
),
results AS (SELECT *, unnest(results) AS result, generate_subscripts(results, 1) AS result_no FROM pages),
entries AS (
    SELECT *, unnest(listed) AS entry, generate_subscripts(listed, 1) AS entry_no
    FROM (
        SELECT file_path, modified_at, result, result_no, json_extract(result, '$.measurements[*]') AS listed
        FROM results
    )
),
candidates AS (
    SELECT coalesce(result ->> 'location', '') AS location, coalesce(result ->> 'city', '') AS city,
        coalesce(result ->> 'country', '') AS country, coalesce(entry ->> 'parameter', '') AS parameter,
        CASE WHEN regexp_full_match(entry ->> 'lastUpdated', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z')
            THEN try_strptime(entry ->> 'lastUpdated', '%Y-%m-%dT%H:%M:%S.%gZ') END AS utc,
        TRY_CAST(entry ->> 'value' AS DOUBLE) AS value, entry ->> 'unit' AS unit,
        TRY_CAST(result ->> '$.coordinates.latitude' AS DOUBLE) AS latitude,
        TRY_CAST(result ->> '$.coordinates.longitude' AS DOUBLE) AS longitude
    FROM entries
    WHERE utc IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
    QUALIFY row_number() OVER (
        PARTITION BY location, city, country, parameter, utc ORDER BY modified_at, file_path, result_no, entry_no
    ) = 1
)
SELECT * FROM candidates ANTI JOIN {{located_readings}} USING (location, city, country, parameter, utc)

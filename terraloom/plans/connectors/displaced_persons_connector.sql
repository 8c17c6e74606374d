WITH polls AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS records
    FROM landed_files WHERE starts_with(file_path, 'displaced/')
),
records AS (
    SELECT file_path, modified_at, unnest(records) AS record, generate_subscripts(records, 1) AS record_no FROM polls
),
entries AS (
    SELECT *, unnest(json_keys(record, side)) AS kind, make_date((record ->> 'year')::INTEGER, 12, 31) AS year_end,
        record ->> 'country_iso' AS country
    FROM records, (VALUES ('country_of_origin'), ('country_of_asylum')) sides(side)
)
SELECT concat_ws('_', country, year_end, side, kind) AS uid, year_end, country, side || '_' || kind AS value_type,
    TRY_CAST(json_extract(record, side) ->> kind AS BIGINT) AS num_people
FROM entries
WHERE country IS NOT NULL AND year(year_end) BETWEEN 1999 AND 2018
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY modified_at, file_path, record_no) = 1
ORDER BY year_end DESC, uid
LIMIT 1000000

WITH records AS (
    SELECT unnest(CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END) AS record
    FROM landed_files WHERE starts_with(file_path, 'asylum/')
)
SELECT record ->> side AS country, side, TRY_CAST(record ->> 'year' AS INTEGER) AS obs_year,
    TRY_CAST(record ->> 'month' AS INTEGER) AS obs_month,
    CASE WHEN json_type(record, 'value') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(record ->> 'value' AS BIGINT) END AS value
FROM records, (VALUES ('country_of_origin'), ('country_of_asylum')) sides(side)
WHERE country IS NOT NULL AND obs_year IS NOT NULL AND obs_month BETWEEN 1 AND 12

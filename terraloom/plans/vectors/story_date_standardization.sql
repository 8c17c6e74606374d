SELECT feature_id, strftime(instant, '%Y-%m-%dT%H:%M:%SZ') AS utc_text, epoch_ms(instant) AS epoch_ms
FROM (
    SELECT feature_id, TRY_CAST(text[:4] AS INTEGER) AS y, CASE
        WHEN y = 0 THEN NULL
        WHEN regexp_full_match(text, '\d{4}|\d{6}|\d{8}') THEN try_strptime((text || '0101')[:8], '%Y%m%d')
        WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d|T\d\d:\d\d:\d\dZ)?')
            THEN try_strptime(text, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%SZ'])
        WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]([01]\d|2[0-3]):[0-5]\d')
            THEN try_strptime(text[:19], '%Y-%m-%dT%H:%M:%S')
                - if(text[20] = '+', 1, -1) * to_minutes(text[21:22]::INTEGER * 60 + text[24:]::INTEGER)
        WHEN regexp_full_match(text, '\d{4}\.\d+')
            THEN make_date(y, 1, 1) + to_seconds(round(text[5:]::DOUBLE * dayofyear(make_date(y, 12, 31)) * 86400))
        END AS instant
    FROM {{story_date_texts}}
)

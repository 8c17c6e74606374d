-- Stories with their trimmed date text, in which dates like 05-Mar-16 are rewritten as yyyy-MM-dd.
SELECT * EXCLUDE (written),
    CASE WHEN regexp_full_match(written, '\d\d-[A-Za-z]{3}-\d\d')
        THEN try_strptime(written[:7] || if(written[8:] >= '70', '19', '20') || written[8:], '%d-%b-%Y')::DATE::TEXT
        ELSE written END AS text
FROM (SELECT *, trim(props.date_text, ' ') AS written FROM geo_features WHERE layer = 'story')

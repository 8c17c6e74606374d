SELECT edition_id, indicator, iso3, name AS country, TRY_CAST(date_text AS INTEGER) AS obs_year, max(value) AS value
FROM indicator_records records JOIN countries ON records.country.value = name
WHERE isfinite(value) AND regexp_full_match(date_text, '\d{4}')
GROUP BY ALL

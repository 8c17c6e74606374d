SELECT edition_id, indicator, list_sort(list_distinct(list(obs_year))) AS years_covered,
    list_has_all(years_covered, [2000, 2015]) AS analysis_possible, count(DISTINCT entity) AS n_entities,
    min(value) FILTER (isfinite(value)) AS min_value, max(value) FILTER (isfinite(value)) AS max_value
FROM (
    SELECT *, country.value AS entity,
        CASE WHEN regexp_full_match(date_text, '\d{4}') THEN date_text::INTEGER
            WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
            THEN year(try_strptime(date_text, '%Y-%m-%dT%H:%M:%SZ'))::INTEGER END AS obs_year
    FROM indicator_records
)
GROUP BY edition_id, indicator

SELECT book_id, sheet, source_key, matched_by, count(DISTINCT row_no) AS n_rows,
    list_sort(list_distinct(list(known.iso3))) AS suggestions
FROM {{georeference_tables}} matched
LEFT JOIN {{country_spellings}} known
    ON spelling <> '' AND contains(replace(replace(lower(source_key), ' ', ''), '’', ''''), spelling)
WHERE source_key IS NOT NULL AND matched.iso3 IS NULL
GROUP BY ALL

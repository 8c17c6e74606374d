WITH items AS (
    SELECT dataset_id, trim(split_part(unnest(parts), '(', 1), ' ') AS name, generate_subscripts(parts, 1) AS place
    FROM (
        SELECT dataset_id, string_split([entry.source_orgs FOR entry IN metadata IF entry.lang = 'en'][1], '/') AS parts
        FROM catalog_datasets
    )
),
looked_up AS (
    SELECT *, if(code IS NULL, 'acronym not yet assigned', label) AS acronym
    FROM items LEFT JOIN code_lists ON list_name = 'organisation' AND code = name
)
SELECT dataset_id, string_agg(name || coalesce(' (' || acronym || ')', ''), '/' ORDER BY place) AS sources,
    string_agg(coalesce(acronym, name), '/' ORDER BY place) AS subtitle,
    list_sort(list_distinct(list(CASE WHEN code IS NULL THEN name END))) AS unknown_names
FROM looked_up
GROUP BY dataset_id

WITH lines AS (
    SELECT *, trim(line[instr(line, ':') + 1:], ' ') AS text
    FROM {{landed_lines}} WHERE starts_with(file_path, 'edits/')
),
fences AS (
    SELECT *, lead(line) OVER onward AS next_fence, lead(line_no) OVER onward AS end_no
    FROM lines WHERE starts_with(line, '*layer id*:') OR line = '~end_layer~'
    WINDOW onward AS (PARTITION BY file_path ORDER BY line_no)
),
blocks AS (
    SELECT fences.modified_at, file_path, fences.line_no, fences.text AS layer_id,
        max_by(lines.text, lines.line_no) FILTER (starts_with(lines.line, 'ds id:') AND lines.line_no < fences.line_no)
            AS dataset_id,
        min_by(lines.text, lines.line_no) FILTER (starts_with(lines.line, '*name*:') AND lines.line_no > fences.line_no)
            AS new_name,
        min_by(lines.text, lines.line_no)
            FILTER (starts_with(lines.line, '*description*:') AND lines.line_no > fences.line_no) AS new_description
    FROM fences JOIN lines USING (file_path)
    WHERE starts_with(fences.line, '*layer id*:') AND next_fence = '~end_layer~' AND lines.line_no < end_no
    GROUP BY ALL
),
latest AS (
    SELECT * FROM blocks
    QUALIFY row_number() OVER (
        PARTITION BY dataset_id, layer_id ORDER BY modified_at DESC, file_path DESC, line_no DESC
    ) = 1
),
listed AS (
    SELECT dataset_id, unnest(layers) AS layer, generate_subscripts(layers, 1) - 1 AS layer_no FROM catalog_datasets
)
SELECT listed.dataset_id, layer_no::INTEGER AS layer_no, layer.id AS layer_id, coalesce(new_name, layer.name) AS name,
    coalesce(new_description, layer.description) AS description, file_path IS NOT NULL AS edited
FROM listed LEFT JOIN latest ON latest.dataset_id = listed.dataset_id AND latest.layer_id = layer.id

SELECT dataset_id, phrase, name, provider, coalesce(contains(lower(name), phrase), false) AS in_name,
    coalesce(list_bool_or([contains(lower(entry.description), phrase) FOR entry IN metadata]), false) AS in_description
FROM catalog_datasets, (VALUES ('flood'), ('fire')) phrases(phrase)
WHERE in_name OR in_description

SELECT dataset_id, coalesce([widget.id FOR widget IN widgets IF widget.published IS NOT FALSE], []) AS kept_ids,
    coalesce([widget.id FOR widget IN widgets IF widget.published IS FALSE], []) AS deleted_ids
FROM catalog_datasets

"""Delete superseded datasets from the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count, when, zeroifnull

from terraloom.jobs import job
from terraloom.operators.loading import delete_keys
from terraloom.scratch import stage
from terraloom.sources.inputs import SCHEMAS, read_input, read_sheet_cells
from terraloom.sources.outputs import Outputs
from terraloom.sources.sheets import records_by_position


def retired_ids(tracking_cells: DataFrame) -> DataFrame:
    """Return (dataset_id, n_listed) for each old ID that the tracking sheets map to a different new ID."""
    return (
        records_by_position(tracking_cells, {"dataset_id": 1, "new_id": 2})
        .filter(col("dataset_id") != col("new_id"))
        .groupBy("dataset_id")
        .agg(count("*").alias("n_listed"))
    )


@job
def catalog_delete_by_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete retired datasets and their layers from the stored catalog, and return the outcome for every ID.

    The stored catalog is initialized from the input. For another table, ID column or ID list, use `delete_keys`.
    """
    outputs = Outputs(spark, out_dir)
    catalog = outputs.table("stored_catalog", SCHEMAS["catalog_datasets"])
    if not catalog.exists():
        catalog.append(read_input(spark, data_dir, "catalog_datasets"))
    before_delete = catalog.read().select(
        "dataset_id", zeroifnull(array_size("layers")).cast("bigint").alias("n_layers")
    )
    ids_to_delete = stage(retired_ids(read_sheet_cells(spark, data_dir, "tracking")))
    outputs.report(
        "stored_catalog",
        deleted=delete_keys(catalog, ids_to_delete.select("dataset_id")),
    )

    is_retired = col("n_listed").isNotNull()
    was_stored = col("n_layers").isNotNull()
    return before_delete.join(ids_to_delete, "dataset_id", "full").select(
        "dataset_id",
        when(~is_retired, "kept")
        .when(was_stored, "deleted")
        .otherwise("unknown")
        .alias("outcome"),
        zeroifnull("n_listed").alias("n_listed"),
        zeroifnull(when(is_retired, col("n_layers"))).alias("n_layers_deleted"),
    )

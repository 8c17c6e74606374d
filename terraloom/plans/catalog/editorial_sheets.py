"""Jobs for the editorial spreadsheets: tracking sheets list planned datasets and metadata sheets describe them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    struct,
    substring,
    when,
    zeroifnull,
)

from terraloom.functions.text import null_to_empty
from terraloom.jobs import job
from terraloom.operators.dedupe import first_per_key, last_per_key
from terraloom.scratch import stage
from terraloom.sources.inputs import read_input, read_sheet_cells
from terraloom.sources.outputs import Outputs
from terraloom.sources.sheets import SHEET_ROW_KEY, records_by_position

TRACKING_COLUMNS = {"code": 0, "old_id": 1, "new_id": 2}
METADATA_COLUMNS = {
    "code": 0,
    "dataset_id": 1,
    "lang": 2,
    "description": 3,
    "spatial_resolution": 4,
    "data_type": 5,
}
ENTRY_KEY = ["dataset_id", "lang"]
EDITED_FIELDS = ["description", "spatial_resolution", "data_type"]
# Resolutions like '30 x 30 m' or '1 km grid' indicate raster data.
RASTER_HINT_PATTERN = "×|x|(?i:grid)"


def read_tracking_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = records_by_position(
        read_sheet_cells(spark, data_dir, "tracking"), TRACKING_COLUMNS
    )
    return rows.withColumn("dataset_id", coalesce("new_id", "old_id"))


def read_metadata_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return records_by_position(
        read_sheet_cells(spark, data_dir, "metadata"), METADATA_COLUMNS
    ).fillna({"lang": "en"})


@job
def catalog_sheet_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the tracking sheets, metadata sheets and catalog by dataset ID to find mismatches."""

    def summarize_by_dataset(rows: DataFrame, sheet_type: str) -> DataFrame:
        rows_with_id = rows.filter(col("dataset_id").isNotNull())
        return rows_with_id.groupBy("dataset_id").agg(
            count("*").alias(f"n_{sheet_type}"),
            F.min("code").alias(f"{sheet_type}_code"),
        )

    catalog = read_input(spark, data_dir, "catalog_datasets").select(
        "dataset_id",
        lit(True).alias("in_catalog"),
        (zeroifnull(array_size("layers")) == 0).alias("lacks_layers"),
    )
    return (
        summarize_by_dataset(read_tracking_rows(spark, data_dir), "tracking")
        .join(
            summarize_by_dataset(read_metadata_rows(spark, data_dir), "metadata"),
            "dataset_id",
            "full",
        )
        .join(catalog, "dataset_id", "full")
        .withColumn(
            "agrees", col("in_catalog") & (col("tracking_code") == col("metadata_code"))
        )
        .select(
            "dataset_id",
            "n_tracking",
            "n_metadata",
            "tracking_code",
            "metadata_code",
            "in_catalog",
            "agrees",
            "lacks_layers",
        )
        .fillna(0)
        .fillna(False)
    )


def metadata_entries(catalog: DataFrame) -> DataFrame:
    """Return the first metadata entry for each dataset and language."""
    entries = catalog.select(
        "dataset_id", posexplode("metadata").alias("position", "entry")
    )
    flattened = entries.select("dataset_id", "position", "entry.*").filter(
        col("lang").isNotNull()
    )
    return first_per_key(flattened, ENTRY_KEY, ["position"]).select(
        *ENTRY_KEY, *EDITED_FIELDS
    )


def merge_metadata(entries: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Upsert the last sheet row per dataset and language into `entries`, recording the action in `outcome`."""
    is_inferred_raster = (null_to_empty("data_type") == "") & col(
        "spatial_resolution"
    ).rlike(RASTER_HINT_PATTERN)
    edits = last_per_key(sheet_rows, ENTRY_KEY, SHEET_ROW_KEY).withColumn(
        "data_type", when(is_inferred_raster, "Raster").otherwise(col("data_type"))
    )
    existing = entries.select(*ENTRY_KEY, struct(*EDITED_FIELDS).alias("old"))
    updates = edits.select(*ENTRY_KEY, struct(*EDITED_FIELDS).alias("new"))
    outcome = (
        when(col("new").isNull(), "kept")
        .when(col("old").isNull(), "inserted")
        .otherwise("updated")
    )
    return (
        existing.join(updates, ENTRY_KEY, "full")
        .withColumn("fields", coalesce("new", "old"))
        .select(*ENTRY_KEY, "fields.*", outcome.alias("outcome"))
    )


@job
def catalog_metadata_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the metadata sheets into the metadata table, which is initialized from the catalog's entries."""
    catalog = read_input(spark, data_dir, "catalog_datasets")
    sheet_rows = stage(read_metadata_rows(spark, data_dir))
    outputs = Outputs(spark, out_dir)
    unmatched = sheet_rows.join(catalog, "dataset_id", "left_anti")
    outputs.warn("unmatched_metadata_rows", unmatched, "sheet rows have no known id")
    table = outputs.table("catalog_metadata")
    entries = table.read() if table.exists() else metadata_entries(catalog)
    table.replace(
        merge_metadata(entries, sheet_rows.join(catalog, "dataset_id", "left_semi"))
    )
    return table.read()


@job
def metadata_topic_packs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export one CSV per topic with its tracked datasets and any existing descriptions."""
    tracked_codes = (
        read_tracking_rows(spark, data_dir).select("code").dropna().distinct()
    )
    latest_metadata = last_per_key(
        read_metadata_rows(spark, data_dir), ["code"], SHEET_ROW_KEY
    )
    topic_packs = stage(
        tracked_codes.join(latest_metadata, "code", "left").select(
            "code",
            substring("code", 1, 3).alias("topic"),
            col("row_no").isNotNull().alias("written"),
            "description",
        )
    )
    Outputs(spark, out_dir).export_csv("topic_packs", topic_packs, split_by=["topic"])
    return topic_packs


@job
def launch_metadata_sheet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export a master metadata sheet with dataset IDs taken from the tracking sheets.

    Uses the last metadata row per code and language, and the last non-null tracked ID per code. Rows
    with an untracked code keep their own ID and are reported.
    """
    latest_tracking = last_per_key(
        read_tracking_rows(spark, data_dir).dropna(subset=["dataset_id"]),
        ["code"],
        SHEET_ROW_KEY,
    )
    latest_metadata = last_per_key(
        read_metadata_rows(spark, data_dir).dropna(subset=["code"]),
        ["code", "lang"],
        SHEET_ROW_KEY,
    )
    tracked_id = col("tracked_id")
    id_status = when(tracked_id.isNull(), "untracked").when(
        tracked_id == col("dataset_id"), "confirmed"
    )
    master = stage(
        latest_metadata.join(
            latest_tracking.select("code", col("dataset_id").alias("tracked_id")),
            "code",
            "left",
        ).select(
            "code",
            "lang",
            coalesce(tracked_id, "dataset_id").alias("dataset_id"),
            id_status.otherwise("corrected").alias("id_status"),
            *EDITED_FIELDS,
        )
    )
    outputs = Outputs(spark, out_dir)
    outputs.warn(
        "untracked_metadata",
        master.filter(col("id_status") == "untracked"),
        "metadata rows aren't tracked",
    )
    outputs.export_csv("launch_metadata", master)
    return master

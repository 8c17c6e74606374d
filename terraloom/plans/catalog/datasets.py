"""Backup, search and cleanup jobs for the catalog's nested dataset records."""

from collections.abc import Sequence
from datetime import datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    exists,
    explode,
    get,
    inline,
    lit,
    lower,
    posexplode,
    sort_array,
    split,
    struct,
    substring_index,
    trim,
    when,
    zeroifnull,
)

from terraloom.functions.dates import timestamp_literal
from terraloom.jobs import DEFAULT_RUN_DATE, job
from terraloom.operators.loading import upsert
from terraloom.sources.inputs import SCHEMAS, read_code_list, read_input
from terraloom.sources.outputs import Outputs

DEFAULT_RUN_TIME = datetime.combine(DEFAULT_RUN_DATE, time.min)
BACKUP_SCHEMA = f"{SCHEMAS['catalog_datasets']}, snapshot_at timestamp_ntz"
NESTED_LISTS = ("metadata", "layers", "widgets", "tags")
# The placeholder that editors search for in the published source lines.
MISSING_ACRONYM = "acronym not yet assigned"


def english_metadata() -> Column:
    """Return the dataset's first English metadata entry, or null if there is none."""
    return get(F.filter("metadata", lambda entry: entry.lang == "en"), 0)


@job
def catalog_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert a full catalog snapshot into the backup table, and return a flat profile of each dataset."""
    snapshot_at = timestamp_literal(run_time)
    backups = Outputs(spark, out_dir).table("catalog_backups", BACKUP_SCHEMA)
    upsert(
        backups,
        read_input(spark, data_dir, "catalog_datasets").withColumn(
            "snapshot_at", snapshot_at
        ),
        ["snapshot_at"],
    )
    resolution = col("english.spatial_resolution")
    frequency = col("english.frequency")
    return (
        backups.read()
        .filter(col("snapshot_at") == snapshot_at)
        .withColumn("english", english_metadata())
        .select(
            *(
                "dataset_id",
                "name",
                "table_name",
                "provider",
                "published",
                "updated_at",
            ),
            *(
                zeroifnull(array_size(array_col)).alias(f"n_{array_col}")
                for array_col in NESTED_LISTS
            ),
            resolution,
            frequency,
            (resolution.eqNullSafe("National") & frequency.eqNullSafe("Annual")).alias(
                "annual_national"
            ),
            "snapshot_at",
        )
    )


@job
def catalog_search(
    spark: SparkSession, data_dir: str, *, phrases: Sequence[str] = ("flood", "fire")
) -> DataFrame:
    """Search dataset names and descriptions in all languages for each phrase, ignoring case."""

    def contains_phrase(text: Column) -> Column:
        return lower(text).contains(lower("phrase"))

    return (
        read_input(spark, data_dir, "catalog_datasets")
        .select(
            "dataset_id",
            "name",
            "provider",
            col("metadata.description").alias("descriptions"),
        )
        .withColumn("phrase", explode(lit(list(phrases))))
        .withColumns(
            {
                "in_name": contains_phrase(col("name")),
                "in_description": exists("descriptions", contains_phrase),
            }
        )
        .filter(col("in_name") | col("in_description"))
        .select("dataset_id", "phrase", "name", "provider", "in_name", "in_description")
        .fillna(False)
    )


@job
def source_acronym_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite each dataset's source organisations with their official acronyms, and list the unknown ones."""
    org_lookup = read_code_list(spark, data_dir, "organisation").selectExpr(
        "code AS name", "label", "true AS listed"
    )
    is_unknown = col("listed").isNull()
    acronym = when(is_unknown, MISSING_ACRONYM).otherwise(col("label"))
    org_struct = struct(
        "position",
        coalesce(concat("name", lit(" ("), acronym, lit(")")), "name").alias("source"),
        coalesce(acronym, "name").alias("subtitle"),
    )
    sorted_orgs = sort_array(collect_list(org_struct))
    return (
        read_input(spark, data_dir, "catalog_datasets")
        .select(
            "dataset_id",
            posexplode(split(english_metadata().source_orgs, "/")).alias(
                "position", "text"
            ),
        )
        .withColumn("name", trim(substring_index("text", "(", 1)))
        .join(org_lookup, "name", "left")
        .groupBy("dataset_id")
        .agg(
            array_join(sorted_orgs.source, "/").alias("sources"),
            array_join(sorted_orgs.subtitle, "/").alias("subtitle"),
            sort_array(collect_set(when(is_unknown, col("name")))).alias(
                "unknown_names"
            ),
        )
    )


@job
def unpublished_widget_purge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete unpublished widgets from a working copy of the catalog, and return the retained and deleted IDs.

    The copy is created on the first run. Widgets are appended to `deleted_widgets` before they are removed.
    """
    outputs = Outputs(spark, out_dir)
    working_copy = outputs.table("catalog_copy", SCHEMAS["catalog_datasets"])
    catalog = (
        working_copy.read()
        if working_copy.exists()
        else read_input(spark, data_dir, "catalog_datasets")
    )
    retained_widgets = F.filter(
        "widgets", lambda widget: ~widget.published.eqNullSafe(False)
    )
    unpublished_widgets = F.filter(
        "widgets", lambda widget: widget.published.eqNullSafe(False)
    )
    n_deleted = outputs.table("deleted_widgets").append(
        catalog.select("dataset_id", inline(unpublished_widgets))
    )
    if n_deleted or not working_copy.exists():
        working_copy.replace(catalog.withColumn("widgets", retained_widgets))
    outputs.report("deleted_widgets", deleted=n_deleted)
    return catalog.select(
        "dataset_id",
        coalesce(retained_widgets.id, array()).alias("kept_ids"),
        coalesce(unpublished_widgets.id, array()).alias("deleted_ids"),
    )

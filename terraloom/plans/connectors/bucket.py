"""Storage bucket monitoring jobs. They read only the object listing, never file contents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_extract, struct, translate

from terraloom.functions.numbers import readable_size
from terraloom.jobs import job
from terraloom.operators.dedupe import first_per_key
from terraloom.operators.matching import substring_join
from terraloom.sources.inputs import read_code_list, list_landed_files


def _read_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bucket's objects, excluding folder markers."""
    return list_landed_files(spark, data_dir).filter(~col("file_path").endswith("/"))


def _usage_aggregates() -> list[Column]:
    latest_object = F.max(struct("modified_at", "file_path"))
    return [
        count("*").alias("n_objects"),
        F.sum("size_bytes").alias("total_bytes"),
        latest_object.modified_at.alias("last_modified"),
        latest_object.file_path.alias("latest_path"),
    ]


@job
def bucket_freshness_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each monitored dataset last received an object, to detect stalled scheduled jobs.

    Each object is assigned to the first listed code found in its path, with the code's dots replaced by '_'.
    """
    codes = read_code_list(spark, data_dir, "monitored").select("code", "list_pos")
    normalized_codes = codes.withColumn("spelling", translate("code", ".", "_"))
    matches = substring_join(
        _read_objects(spark, data_dir), "file_path", normalized_codes, "spelling"
    )
    usage = (
        first_per_key(matches, ["file_path"], ["list_pos", "code"])
        .groupBy("code")
        .agg(*_usage_aggregates())
    )
    return codes.select("code").join(usage, "code", "left").fillna(0)


@job
def bucket_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the object count, total size and latest object per top-level folder and file type."""
    folder = regexp_extract("file_path", "^([^/]*)/", 1)
    file_type = regexp_extract("file_path", r"\.([^./]*)\z", 1)
    return (
        _read_objects(spark, data_dir)
        .groupBy(folder.alias("folder"), file_type.alias("file_type"))
        .agg(*_usage_aggregates())
        .withColumn("total_size", readable_size("total_bytes"))
    )

"""Jobs for smoke plume polygons, derived daily from satellite imagery."""

from dataclasses import asdict
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    explode,
    lit,
    sequence,
    translate,
)

from terraloom.functions.numbers import is_finite
from terraloom.functions.text import make_uid
from terraloom.jobs import DEFAULT_RUN_DATE, job
from terraloom.operators.columns import ensure_min_parallelism
from terraloom.operators.dedupe import first_per_key
from terraloom.operators.intervals import TIME_BUCKET_KEY, bucket_by_time
from terraloom.operators.loading import RetentionPolicy, load_and_prune, filter_new_rows
from terraloom.operators.ranking import add_row_numbers
from terraloom.operators.spatial import points_in_polygons
from terraloom.plans.air.readings import (
    ARRIVAL_ORDER,
    filter_valid_measurements,
    read_readings,
)
from terraloom.sources.inputs import RINGS_TYPE, read_vector_layer
from terraloom.sources.outputs import Outputs

PLUME_SCHEMA = f"""
    uid string, file_date date, satellite string, start_ts timestamp_ntz, end_ts timestamp_ntz, density double,
    rings {RINGS_TYPE}, position bigint"""


def _read_plumes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_vector_layer(spark, data_dir, "smoke").selectExpr(
        "feature_id",
        "file_date",
        "props.name AS satellite",
        "props.start_ts",
        "props.end_ts",
        "props.amount AS density",
        "rings",
    )


@job
def smoke_polygon_connector(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    max_age_days: int = 10 * 365,
    max_rows: int = 10_000,
) -> DataFrame:
    """Incrementally load plumes for past dates not yet in the table, then prune it by age and row count."""
    start_date = run_date - timedelta(days=max_age_days)
    end_date = run_date - timedelta(days=1)
    outputs = Outputs(spark, out_dir)
    table = outputs.table("smoke_plumes", PLUME_SCHEMA, cluster_by=["file_date"])
    source_plumes = _read_plumes(spark, data_dir).filter(
        col("file_date").between(start_date, end_date)
    )
    expected_dates = spark.range(1).select(
        explode(sequence(lit(start_date), lit(end_date))).alias("file_date")
    )
    available_dates = (
        source_plumes.select("file_date")
        .union(table.read().select("file_date"))
        .distinct()
    )
    outputs.warn(
        "missing_smoke_days",
        expected_dates.join(available_dates, "file_date", "left_anti"),
        "days have no smoke file",
    )

    new_plumes = (
        add_row_numbers(
            filter_new_rows(source_plumes, table, ["file_date"]),
            ["feature_id"],
            "position",
            per=["file_date"],
        )
        .withColumn("position", col("position") - 1)
        .withColumn(
            "uid",
            make_uid(translate(col("file_date").cast("string"), "-", ""), "position"),
        )
    )
    retention = RetentionPolicy("file_date", max_rows, start_date, ties=["position"])
    outputs.report(
        "smoke_plumes", **asdict(load_and_prune(table, new_plumes, retention))
    )
    return table.read().drop("position")


@job
def smoke_plume_readings(
    spark: SparkSession, data_dir: str, *, parameter: str = "pm25"
) -> DataFrame:
    """Aggregate the particulate readings within each plume's polygon and time range."""
    readings = (
        filter_valid_measurements(read_readings(spark, data_dir))
        .filter((col("parameter") == parameter) & is_finite("longitude", "latitude"))
        .select(*ARRIVAL_ORDER, "location", "utc", "value", "longitude", "latitude")
    )
    readings = first_per_key(readings, ["location", "utc"], ARRIVAL_ORDER)
    plumes = ensure_min_parallelism(
        _read_plumes(spark, data_dir).select(
            "feature_id", "start_ts", "end_ts", "rings"
        )
    )
    readings, plumes = bucket_by_time(readings, "utc", plumes, "start_ts", "end_ts")
    return (
        points_in_polygons(
            readings, "longitude", "latitude", plumes, on=TIME_BUCKET_KEY
        )
        .filter(col("utc").between(col("start_ts"), col("end_ts")))
        .groupBy("feature_id")
        .agg(
            count("*").alias("n_readings"),
            count_distinct("location").alias("n_locations"),
            avg("value").alias("mean_value"),
            F.max("value").alias("max_value"),
        )
    )

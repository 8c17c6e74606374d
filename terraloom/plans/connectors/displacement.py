"""Ingest asylum requests and counts of displaced people from polled JSON files."""

from dataclasses import asdict
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    inline,
    last_day,
    lit,
    make_date,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from terraloom.functions.numbers import to_integer
from terraloom.functions.text import make_uid
from terraloom.jobs import DEFAULT_RUN_DATE, job
from terraloom.operators.dedupe import first_per_key
from terraloom.operators.loading import RetentionPolicy, load_and_prune, filter_new_rows
from terraloom.sources.files import (
    FILE_METADATA_COLUMNS,
    parse_json_documents,
    unreadable,
)
from terraloom.sources.inputs import read_landed_files
from terraloom.sources.outputs import Outputs

SIDES = ("country_of_origin", "country_of_asylum")

ASYLUM_FILE_SCHEMA = """
    array<struct<country_of_origin: string, country_of_asylum: string, year: int, month: int, value: bigint>>"""
ASYLUM_SCHEMA = """
    uid string, month_end date, country string, value_type string, num_people bigint,
    some_stats_confidential boolean"""
DISPLACED_FILE_SCHEMA = """
    array<struct<country_iso: string, year: int,
                 country_of_origin: map<string, string>, country_of_asylum: map<string, string>>>"""
DISPLACED_SCHEMA = (
    "uid string, year_end date, country string, value_type string, num_people bigint"
)


def _explode_sides(value_col: str) -> Column:
    """Unpivot the origin and asylum columns into two rows, with the name in `side` and the value in `value_col`."""
    return inline(
        array(
            *(
                struct(lit(side).alias("side"), col(side).alias(value_col))
                for side in SIDES
            )
        )
    )


def _retained_years(run_date: date, n_years: int) -> range:
    return range(run_date.year - n_years + 1, run_date.year + 1)


def _build_retention_policy(
    time_col: str, run_date: date, n_years: int, max_rows: int
) -> RetentionPolicy:
    return RetentionPolicy(
        time_col,
        max_rows,
        not_before=run_date - timedelta(days=365.25 * n_years),
        ties=["uid"],
    )


def asylum_requests(documents: DataFrame) -> DataFrame:
    """Return (year, month, side, country, value) per record and non-null country. Withheld values are null."""
    return (
        documents.select(inline("content"))
        .filter(col("year").isNotNull() & col("month").between(1, 12))
        .select("year", "month", "value", _explode_sides("country"))
        .filter(col("country").isNotNull())
    )


@job
def asylum_monthly_connector(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    n_years: int = 20,
    max_rows: int = 1_000_000,
    clear_first: bool = False,
) -> DataFrame:
    """Load monthly asylum requests by origin and host country, flagging totals with withheld values."""
    outputs = Outputs(spark, out_dir)
    documents = parse_json_documents(
        read_landed_files(spark, data_dir, "asylum"), ASYLUM_FILE_SCHEMA
    )
    outputs.warn(
        "malformed_asylum_files", unreadable(documents), "asylum files are malformed"
    )
    years = _retained_years(run_date, n_years)
    totals = (
        asylum_requests(documents)
        .filter(col("year").between(years[0], years[-1]))
        .groupBy("country", "year", "month", col("side").alias("value_type"))
        .agg(
            zeroifnull(F.sum("value")).alias("num_people"),
            bool_or(col("value").isNull()).alias("some_stats_confidential"),
        )
        .withColumn("month_end", last_day(make_date("year", "month", lit(1))))
        .withColumn("uid", make_uid("country", "month_end", "value_type"))
    )
    table = outputs.table("asylum_requests", ASYLUM_SCHEMA)
    if clear_first:
        table.clear()
    retention = _build_retention_policy("month_end", run_date, n_years, max_rows)
    new_rows = filter_new_rows(totals, table, ["uid"])
    outputs.report(
        "asylum_requests", **asdict(load_and_prune(table, new_rows, retention))
    )
    return table.read()


@job
def asylum_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly outflow and inflow of asylum seekers for each country."""
    outflow, inflow = (
        zeroifnull(F.sum(when(col("side") == side, col("value")))) for side in SIDES
    )
    return (
        asylum_requests(
            parse_json_documents(
                read_landed_files(spark, data_dir, "asylum"), ASYLUM_FILE_SCHEMA
            )
        )
        .groupBy(
            "country", col("year").alias("obs_year"), col("month").alias("obs_month")
        )
        .agg(outflow.alias("fleeing"), inflow.alias("arriving"))
    )


def displaced_counts(documents: DataFrame, years: range) -> DataFrame:
    """Return one row per country, year and population type, keeping the count from the earliest poll."""
    entries = (
        documents.select(
            *FILE_METADATA_COLUMNS, posexplode("content").alias("record_no", "record")
        )
        .select(*FILE_METADATA_COLUMNS, "record_no", "record.*")
        .filter(
            col("country_iso").isNotNull() & col("year").between(years[0], years[-1])
        )
        .select("*", _explode_sides("kinds"))
        .select("*", posexplode("kinds").alias("entry_no", "kind", "people"))
        .select(
            *FILE_METADATA_COLUMNS,
            "record_no",
            "entry_no",
            make_date("year", lit(12), lit(31)).alias("year_end"),
            col("country_iso").alias("country"),
            make_uid("side", "kind").alias("value_type"),
            to_integer("people", "bigint").alias("num_people"),
        )
        .withColumn("uid", make_uid("country", "year_end", "value_type"))
    )
    return first_per_key(
        entries, ["uid"], ["modified_at", "file_path", "record_no", "entry_no"]
    )


@job
def displaced_persons_connector(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    n_years: int = 20,
    max_rows: int = 1_000_000,
) -> DataFrame:
    """Load yearly counts of displaced people in long format. Later polls never update a stored count."""
    outputs = Outputs(spark, out_dir)
    documents = parse_json_documents(
        read_landed_files(spark, data_dir, "displaced"), DISPLACED_FILE_SCHEMA
    )
    years = _retained_years(run_date, n_years)
    source_years = documents.select(explode("content.year").alias("year")).distinct()
    missing_years = (
        spark.range(years.start, years.stop, numPartitions=1)
        .toDF("year")
        .join(source_years, "year", "left_anti")
    )
    outputs.warn(
        "years_without_content",
        missing_years,
        "years have no content and were passed over",
    )

    table = outputs.table("displaced_persons", DISPLACED_SCHEMA)
    new_rows = filter_new_rows(displaced_counts(documents, years), table, ["uid"])
    retention = _build_retention_policy("year_end", run_date, n_years, max_rows)
    outputs.report(
        "displaced_persons", **asdict(load_and_prune(table, new_rows, retention))
    )
    return table.read()

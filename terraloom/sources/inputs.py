"""Input table readers and their declared schemas.

Text inputs default to UTF-8, and delimited files to having a header. Override this in the data folder's `dialects.json`:

    {"market_prices": {"encoding": "ISO-8859-1", "separator": ";", "header": false},
     "catalog_datasets": {"multiline": true},
     "landed_files/investments": {"encoding": "windows-1252"}}

In a `multiline` table, quoted fields may contain line breaks, and nested columns are JSON-encoded.
"""

import json
import logging
from collections.abc import Mapping
from contextlib import suppress

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, explode, isnull, lit, when
from pyspark.sql.types import StructType

from terraloom.filesystem import StoragePath
from terraloom.functions.text import lines
from terraloom.scratch import stage
from terraloom.sources.delimited import DelimitedSource
from terraloom.sources.feature_collections import (
    SYNTAX,
    ParsedCollections,
    parse_collections,
    split_collections,
)
from terraloom.sources.files import (
    parse_csv_files,
    read_folder_pieces,
    read_delimited,
    read_folder,
    read_lines,
    parse_csv_records,
)
from terraloom.sources.listing import list_folder
from terraloom.sources.quoted_csv import (
    read_quoted_records,
    decode_records,
    require_valid_records,
)
from terraloom.sources.scanning import CsvSyntax
from terraloom.sources.splitting import split_files
from terraloom.sources.tables import Table

log = logging.getLogger("terraloom")

RINGS_TYPE = "array<array<struct<x: double, y: double>>>"

SCHEMAS = {
    "air_readings": """
        line_id bigint, file_date date, location string, city string, country string, utc timestamp_ntz,
        parameter string, value double, unit string, latitude double, longitude double""",
    "indicator_records": """
        edition_id bigint, indicator string, country struct<id: string, value: string>, date_text string,
        value double""",
    "market_prices": """
        line_id bigint, adm0_name string, adm1_name string, mkt_name string, cm_name string, mp_year int,
        mp_month int, mp_price double""",
    "trade_flows": """
        flow_year int, kind string, src_country string, src_industry string, category string,
        dst_country string, dst_industry string, value double""",
    "raster_pixels": """
        layer string, band int, px_row int, px_col int, value double, nodata double, time_units string,
        time_offset double""",
    "geo_features": f"""
        feature_id bigint, layer string, file_date date, longitude double, latitude double, rings {RINGS_TYPE},
        props struct<name: string, iso3: string, kind: string, amount: double, obs_year: int,
                     date_text: string, start_ts: timestamp_ntz, end_ts: timestamp_ntz>""",
    "landed_files": "file_path string, modified_at timestamp_ntz, size_bytes bigint, body string",
    "sheet_cells": "book_id bigint, kind string, sheet string, row_no int, col_no int, cell string",
    "catalog_datasets": """
        dataset_id string, name string, table_name string, provider string, published boolean,
        updated_at timestamp_ntz,
        metadata array<struct<lang: string, description: string, source_orgs: string,
                              spatial_resolution: string, frequency: string, data_type: string>>,
        layers array<struct<id: string, name: string, description: string>>,
        widgets array<struct<id: string, name: string, published: boolean>>,
        tags array<string>""",
    "pledge_documents": """
        document_id bigint, file_name string, html string,
        entities array<struct<name: string, salience: double>>""",
    "documents": "doc_id bigint, text string, lang string, source string",
    "pages": "page_id bigint, url string, html string",
    "countries": """
        iso3 string, iso2 string, name string, aliases array<string>, region_group string,
        income_group string, gdp_start_year int, gdp_end_year int""",
    "code_lists": "list_name string, code string, label string, targets array<string>, list_pos int",
    "raster_tiles": """
        tile_id bigint, layer string, file_name string, top_row int, left_col int, width int, nodata double,
        pixels array<double>""",
    "projected_tiles": """
        tile_id bigint, layer string, crs string, origin_x double, origin_y double, cell_size double, width int,
        nodata double, pixels array<double>""",
    "field_reports": """
        report_id bigint, date_text string,
        parts struct<year: int, month: int, day: int, hour: int, minute: int, second: int>, tz_name string""",
    "opinion_words": "word string, polarity double, reverses boolean",
}


def _read_dialect(spark: SparkSession, data_dir: str, name: str) -> dict:
    config_path = StoragePath(spark, f"{data_dir}/dialects.json")
    return json.loads(config_path.read()).get(name, {}) if config_path.exists() else {}


def _bucket(spark: SparkSession, data_dir: str) -> str | None:
    """Return the raw `landed_files` folder, or None if it is missing or `landed_files.parquet` exists."""
    folder = f"{data_dir}/landed_files"
    return (
        folder
        if StoragePath(spark, folder).exists()
        and not StoragePath(spark, f"{folder}.parquet").exists()
        else None
    )


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from the first matching file or folder in `data_dir`.

    The lookup order is `<name>.parquet`, `<name>.json` (JSON Lines), `<name>.csv`, `<name>.tsv`, then a table
    `<name>` written by a job. `landed_files` can also be a folder of raw files.
    """
    base_path = f"{data_dir}/{name}"
    schema = SCHEMAS[name]

    def read_delimited_input(path: str) -> DataFrame:
        defaults = {"separator": "\t" if path.endswith(".tsv") else ","}
        dialect = {
            **defaults,
            "header": True,
            "encoding": "UTF-8",
            **_read_dialect(spark, data_dir, name),
        }
        if not dialect.pop("multiline", False):
            return read_delimited(spark, path, schema, **dialect)
        columns = None if dialect["header"] else StructType.fromDDL(schema).names
        source = DelimitedSource(
            path, dialect["encoding"], dialect["separator"], columns
        )
        return require_valid_records(read_quoted_records(spark, source, schema))

    def read_folder_input(path: str) -> DataFrame:
        if name == "landed_files":
            return read_folder(spark, path, **_read_dialect(spark, data_dir, name))
        return Table(spark, path, schema).read()

    readers = {
        f"{base_path}.parquet": spark.read.schema(schema).parquet,
        f"{base_path}.json": spark.read.schema(schema).json,
        f"{base_path}.csv": read_delimited_input,
        f"{base_path}.tsv": read_delimited_input,
        base_path: read_folder_input,
    }
    for path, reader in readers.items():
        if StoragePath(spark, path).exists():
            return reader(path)
    raise FileNotFoundError(
        f"The input table {name} is missing; looked for {', '.join(readers)}."
    )


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register each input table found in `data_dir` as a temporary view with the same name."""
    for name in SCHEMAS:
        with suppress(FileNotFoundError):
            read_input(spark, data_dir, name).createOrReplaceTempView(name)


def read_code_list(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    return (
        read_input(spark, data_dir, "code_lists")
        .filter(col("list_name") == list_name)
        .drop("list_name")
    )


def _prefix_file_paths(folder: str, df: DataFrame) -> DataFrame:
    return df.withColumn("file_path", concat(lit(f"{folder}/"), "file_path"))


def read_landed_files(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Read the landed files under one top-level folder of the bucket, without opening files in other folders.

    Raw files are read and decoded only once, however many passes a job makes. Files that fail to decode get a null
    body, and a warning is logged.
    """
    if not (bucket := _bucket(spark, data_dir)):
        return read_input(spark, data_dir, "landed_files").filter(
            col("file_path").startswith(f"{folder}/")
        )
    dialect = _read_dialect(spark, data_dir, f"landed_files/{folder}")
    files = _prefix_file_paths(
        folder, read_folder(spark, f"{bucket}/{folder}", **dialect)
    )
    observation = Observation()
    failed_path = when(isnull("body"), col("file_path"))
    staged = stage(
        files.observe(
            observation,
            count(failed_path).alias("count"),
            F.min(failed_path).alias("example"),
        )
    )
    if observation.get["count"]:
        log.warning(
            "%(count)d files, such as %(example)s, can't be decoded; see dialects.json",
            observation.get,
        )
    return staged


def read_landed_lines(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Read the landed files under `folder` as unordered (file_path, line) rows. Raw files may be of any size."""
    if bucket := _bucket(spark, data_dir):
        dialect = _read_dialect(spark, data_dir, f"landed_files/{folder}")
        return _prefix_file_paths(
            folder, read_lines(spark, f"{bucket}/{folder}", **dialect)
        )
    return read_landed_files(spark, data_dir, folder).select(
        "file_path", explode(lines("body")).alias("line")
    )


def read_landed_csv_records(
    spark: SparkSession, data_dir: str, folder: str, schema: Mapping[str, str]
) -> DataFrame:
    """Parse the landed files under `folder` into CSV records, as `parse_csv_files` does.

    Raw files may be of any size. A record that fails to decode has no fields.
    """
    if not (bucket := _bucket(spark, data_dir)):
        return parse_csv_files(read_landed_files(spark, data_dir, folder), schema).drop(
            "modified_at"
        )
    segments = split_files(
        read_folder_pieces(spark, f"{bucket}/{folder}", CsvSyntax.anchor), CsvSyntax()
    ).segments
    decoded = decode_records(
        _prefix_file_paths(folder, segments),
        **_read_dialect(spark, data_dir, f"landed_files/{folder}"),
    )
    records = decoded.select(
        "file_path", col("segment_no").alias("record_no"), "record"
    )
    return parse_csv_records(records, schema).fillna({"n_fields": 0})


def read_landed_collections(
    spark: SparkSession, data_dir: str, folder: str
) -> ParsedCollections:
    """Parse the landed files under `folder` as feature collections.

    Raw files may be of any size. Malformed files produce no features.
    """
    if not (bucket := _bucket(spark, data_dir)):
        return parse_collections(read_landed_files(spark, data_dir, folder))
    parsed = split_collections(
        _prefix_file_paths(
            folder, read_folder_pieces(spark, f"{bucket}/{folder}", SYNTAX.anchor)
        )
    )
    return ParsedCollections(
        parsed.features.join(parsed.faulty, "file_path", "left_anti"), parsed.faulty
    )


def read_landed_files_by_name(
    spark: SparkSession, data_dir: str, pattern: str
) -> DataFrame:
    """Read landed files from all folders. Raw files are opened only if their names match `pattern`."""
    if bucket := _bucket(spark, data_dir):
        return read_folder(
            spark, bucket, pattern, **_read_dialect(spark, data_dir, "landed_files")
        )
    return read_input(spark, data_dir, "landed_files")


def list_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the path, modification time and size of every landed file."""
    if bucket := _bucket(spark, data_dir):
        return list_folder(spark, bucket)
    return read_input(spark, data_dir, "landed_files").drop("body")


def read_vector_layer(spark: SparkSession, data_dir: str, layer: str) -> DataFrame:
    return read_input(spark, data_dir, "geo_features").filter(col("layer") == layer)


def read_raster_layer(spark: SparkSession, data_dir: str, layer: str) -> DataFrame:
    return read_input(spark, data_dir, "raster_pixels").filter(col("layer") == layer)


def read_sheet_cells(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return (
        read_input(spark, data_dir, "sheet_cells")
        .filter(col("kind") == kind)
        .drop("kind")
    )

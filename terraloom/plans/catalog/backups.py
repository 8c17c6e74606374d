"""Restore the catalog from a backup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from terraloom.sources.delimited import DelimitedSource
from terraloom.sources.inputs import SCHEMAS
from terraloom.sources.outputs import Outputs
from terraloom.sources.quoted_csv import PROVENANCE_COLUMNS, read_quoted_records


def restore_catalog(
    spark: SparkSession,
    path: str,
    out_dir: str | None = None,
    *,
    delimiter: str = ",",
    encoding: str = "UTF-8",
    schema: str = SCHEMAS["catalog_datasets"],
    table: str = "catalog_datasets",
) -> DataFrame:
    """Restore the catalog, or any table with the given schema, from a CSV backup of any size.

    Quoted fields may span multiple lines, and nested columns are JSON-encoded. The output overwrites any existing
    table and can be used as input to other jobs. Its second column, `record_no`, is each record's position after
    the header. Malformed records are reported with their raw text and the rejection reason.
    """
    records = read_quoted_records(
        spark, DelimitedSource(path, encoding, delimiter), schema
    )
    first_col, *other_cols = (
        records["values"][name].alias(name) for name in StructType.fromDDL(schema).names
    )
    return Outputs(spark, out_dir).save_sound(
        table, records, [first_col, "record_no", *other_cols], PROVENANCE_COLUMNS
    )

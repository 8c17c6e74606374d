"""Ingest delimited food price source files."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from terraloom.scratch import stage
from terraloom.sources.delimited import DelimitedSource, read_records
from terraloom.sources.inputs import SCHEMAS
from terraloom.sources.outputs import Outputs


def load_price_files(
    spark: SparkSession, sources: Sequence[DelimitedSource], out_dir: str | None = None
) -> DataFrame:
    """Load files with different encodings, delimiters and headers into the typed `market_prices` table.

    Records that can't be decoded or parsed are rejected and reported with their source file and the reason. The
    output directory can be used as `data_dir` for the other price jobs.
    """
    schema = SCHEMAS["market_prices"]
    records = stage(
        reduce(
            DataFrame.union, (read_records(spark, source, schema) for source in sources)
        )
    )
    is_valid = col("problem").isNull()
    outputs = Outputs(spark, out_dir)
    rejected_records = records.filter(~is_valid).select("file", "problem", "record")
    n_rejected = outputs.warn(
        "rejected_price_records",
        rejected_records,
        "price records can't be decoded or parsed",
    )
    table = outputs.table("market_prices", schema)
    outputs.report(
        "market_prices",
        loaded=table.replace(records.filter(is_valid)),
        rejected=n_rejected,
    )
    return table.read()

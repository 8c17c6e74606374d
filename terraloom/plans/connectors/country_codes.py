"""Parse country code lists pasted from web pages, with one table cell per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, posexplode, size

from terraloom.functions.numbers import floor_div
from terraloom.functions.text import lines
from terraloom.jobs import job
from terraloom.operators.columns import with_columns_evaluated_once
from terraloom.sources.inputs import read_landed_files

LINES_PER_RECORD = 3


@job
def three_line_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse lists with three lines per country (name, code, number) into (name, code) pairs."""
    line_pairs = arrays_zip(
        col("lines").alias("name"), F.slice("lines", 2, size("lines")).alias("code")
    )
    return (
        with_columns_evaluated_once(
            read_landed_files(spark, data_dir, "codes"), lines=lines("body")
        )
        .select("file_path", posexplode(line_pairs).alias("position", "pair"))
        .filter(
            (col("position") % LINES_PER_RECORD == 0) & col("pair.code").isNotNull()
        )
        .select(
            "file_path",
            floor_div("position", LINES_PER_RECORD).cast("int").alias("record_no"),
            "pair.*",
        )
    )

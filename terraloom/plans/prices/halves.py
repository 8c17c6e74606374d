"""Split the price table to fit within an upload size limit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from terraloom.jobs import job
from terraloom.operators.ranking import add_row_numbers
from terraloom.sources.inputs import read_input
from terraloom.sources.outputs import Outputs


@job
def price_table_halves(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the price table as two halves in file order. If the row count is odd, the second half gets the extra row."""
    prices = read_input(spark, data_dir, "market_prices")
    half = when(col("row_no") <= prices.count() // 2, 1).otherwise(2)
    numbered = add_row_numbers(prices, ["line_id"], "row_no").withColumn("half", half)
    outputs = Outputs(spark, out_dir)
    first_half, second_half = (
        outputs.save(f"prices_half_{n}", numbered.filter(col("half") == n))
        for n in (1, 2)
    )
    return first_half.unionByName(second_half).select("line_id", "row_no", "half")

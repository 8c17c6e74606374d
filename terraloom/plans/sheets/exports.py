"""Import sheets exported as CSV or TSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from terraloom.jobs import job
from terraloom.sources.files import is_strict_csv, read_folder
from terraloom.sources.inputs import read_landed_files_by_name
from terraloom.sources.outputs import Outputs
from terraloom.sources.sheets import cells_from_csv

EXPORT_FILE_GLOB = "*.[ct]sv"


@job
def sheet_export_import(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folder: str | None = None,
    delimiter: str | None = None,
    encoding: str = "UTF-8",
    kind: str = "wide",
) -> DataFrame:
    """Parse .csv and .tsv files into cells for the sheet jobs, and report unreadable files.

    Files are read from `folder` with the given `encoding`, or from the bucket if no folder is set. `delimiter`
    defaults to a tab for .tsv, a semicolon under materials/ and a comma otherwise. Cells are written to the
    `sheet_cells` table with the given `kind`, so the sheet jobs can use the output directory as their data directory.
    """
    if delimiter is not None and len(delimiter) != 1:
        raise ValueError("The delimiter must be a single character.")
    if folder:
        files = read_folder(spark, folder, EXPORT_FILE_GLOB, encoding)
    else:
        files = read_landed_files_by_name(spark, data_dir, EXPORT_FILE_GLOB)
    path = col("file_path")
    files = files.filter(path.endswith(".csv") | path.endswith(".tsv"))
    default_separator = (
        when(path.endswith(".tsv"), "\t")
        .when(path.startswith("materials/"), ";")
        .otherwise(",")
    )
    separator = lit(delimiter) if delimiter else default_separator
    is_valid = is_strict_csv("body", separator)
    problem = when(
        col("body").isNull() & (col("size_bytes") > 0), "not decodable"
    ).when(~is_valid, "stray quote")

    outputs = Outputs(spark, out_dir)
    outputs.warn(
        "unreadable_sheets",
        files.select(path, problem.alias("problem")).dropna(),
        "sheets can't be read",
    )
    cells = outputs.save(
        "sheet_cells", cells_from_csv(files.filter(is_valid), kind, separator)
    )
    return cells.select("file_path", "row_no", "col_no", "cell")

"""Read large delimited files of any dialect and flag every malformed record."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_join, coalesce, col, encode, when
from pyspark.sql.types import StringType, StructField, StructType

from terraloom.sources.files import decoded, cast_field

# This encoding maps each byte to one character, so the source encoding can be validated after reading.
_BYTE_PRESERVING_ENCODING = "ISO-8859-1"


@dataclass(frozen=True)
class DelimitedSource:
    """A delimited file or folder with one record per line and RFC 4180 quoting.

    `columns` provides the column names for headerless files. If None, every file must start with the same header.
    """

    path: str
    encoding: str = "UTF-8"
    delimiter: str = ","
    columns: Sequence[str] | None = None


def read_records(
    spark: SparkSession, source: DelimitedSource, schema: str
) -> DataFrame:
    """Read the columns of `schema` plus the source `file` and, for malformed rows, the `problem` and raw `record`.

    Files are split across tasks, so they can be any size. Empty fields become null. A record is malformed if it has
    the wrong number of fields, can't be decoded, or has a field that can't be cast to its column's type.
    """
    target_schema = StructType.fromDDL(schema)
    dialect = {
        "sep": source.delimiter,
        "encoding": _BYTE_PRESERVING_ENCODING,
        "escape": '"',
        "header": source.columns is None,
    }
    reader = spark.read.options(
        **dialect, enforceSchema=False, columnNameOfCorruptRecord="_ragged"
    )
    source_columns = (
        source.columns or reader.csv(source.path).columns or target_schema.names
    )
    if missing_columns := set(target_schema.names) - set(source_columns):
        raise ValueError(f"{source.path} lacks the columns {sorted(missing_columns)}.")
    raw_df = reader.csv(
        source.path,
        StructType(
            [StructField(name, StringType()) for name in [*source_columns, "_ragged"]]
        ),
    )

    record = coalesce(
        "_ragged",
        array_join(
            array(*(raw_df[i] for i in range(len(source_columns)))),
            source.delimiter,
            "",
        ),
    )
    checks = [
        when(col("_ragged").isNotNull(), "wrong number of fields"),
        when(
            decoded(
                encode(record, _BYTE_PRESERVING_ENCODING), source.encoding
            ).isNull(),
            f"not {source.encoding}",
        ),
    ]
    typed_columns = []
    for field in target_schema:
        data_type = field.dataType.simpleString()
        value = cast_field(
            decoded(encode(field.name, _BYTE_PRESERVING_ENCODING), source.encoding),
            data_type,
        )
        typed_columns.append(value.alias(field.name))
        checks.append(
            when(
                (col(field.name) != "") & value.isNull(),
                f"{field.name} is no {data_type}",
            )
        )
    problem = coalesce(*checks)
    source_file = raw_df.metadataColumn("_metadata").file_path.alias("file")
    return raw_df.select(
        *typed_columns,
        source_file,
        problem.alias("problem"),
        when(problem.isNotNull(), record).alias("record"),
    )

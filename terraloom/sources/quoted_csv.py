"""Reader for delimited files of any size whose quoted fields may contain line breaks, as RFC 4180 allows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    format_string,
    get,
    inline,
    lit,
    make_valid_utf8,
    raise_error,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from terraloom.functions.json_text import parse_json_strict
from terraloom.operators.columns import with_columns_evaluated_once
from terraloom.operators.joins import skew_safe_join
from terraloom.scratch import stage
from terraloom.sources.delimited import DelimitedSource
from terraloom.sources.files import (
    decoded,
    read_file_pieces,
    split_csv_fields_strict,
    unquoted,
    strip_suffix,
)
from terraloom.sources.scanning import CsvSyntax
from terraloom.sources.splitting import MAX_RECORD_BYTES, split_files

# Metadata columns returned alongside each record's `values`.
PROVENANCE_COLUMNS = ["file_path", "record_no", "problem", "record"]


def decode_records(segments: DataFrame, encoding: str = "UTF-8") -> DataFrame:
    """Decode each CSV segment into `record`, without its line ending; null if it is too long or fails to decode."""
    return with_columns_evaluated_once(
        segments, record=decoded(strip_suffix(col("data"), "\r"), encoding)
    )


def _parse_field(field: Column, data_type: DataType) -> Column:
    text = unquoted(field)
    if isinstance(data_type, ArrayType | MapType | StructType):
        return parse_json_strict(text, data_type)
    return text if isinstance(data_type, StringType) else text.try_cast(data_type)


def _map_header_columns(header: Column, column_names: Sequence[str]) -> list[Column]:
    """Return the header's column count (`width`) and the 1-based positions of `column_names` (`places`, 0 if missing)."""
    positions = transform(
        lit(list(column_names)), lambda name: array_position(header, name).cast("int")
    )
    return [array_size(header).alias("width"), positions.alias("places")]


def read_quoted_records(
    spark: SparkSession,
    source: DelimitedSource,
    schema: str,
    most_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read one row per record: a `values` struct matching `schema`, then file_path, record_no, `problem` and `record`.

    Each file is read in parallel, and `record_no` starts at 0 after its header. Records end with LF or CRLF. Columns
    are resolved by name from each file's header, so files may order them differently or have extra ones. An empty
    field is null, a quoted empty field is an empty string, and arrays, maps and structs are parsed as JSON.

    No records are dropped. A record gets a `problem` and keeps its raw text if it exceeds `most_bytes`, fails to
    decode, has a misplaced quote, has the wrong number of fields, or has a field that does not match its type.
    """
    target_schema = StructType.fromDDL(schema)
    syntax = CsvSyntax(source.delimiter)
    split_result = split_files(
        read_file_pieces(spark, source.path, syntax.anchor), syntax, most_bytes
    )

    def with_fields(segments: DataFrame) -> DataFrame:
        fields = split_csv_fields_strict("record", source.delimiter)
        return with_columns_evaluated_once(
            decode_records(segments, source.encoding), fields=fields
        )

    records = with_fields(split_result.segments).withColumn(
        "record_no", col("segment_no") - int(source.columns is None)
    )
    if source.columns is None:
        headers = with_fields(split_result.outline.filter(col("segment_no") == 0))
        layouts = stage(
            headers.select(
                "file_path",
                *_map_header_columns(
                    transform("fields", unquoted), target_schema.names
                ),
            )
        )
        records = skew_safe_join(
            records.filter(col("record_no") >= 0), layouts, ["file_path"]
        )
    else:
        records = records.select(
            "*", *_map_header_columns(lit(list(source.columns)), target_schema.names)
        )

    raw_values = [
        get("fields", col("places")[i] - 1) for i in range(len(target_schema))
    ]
    values = struct(
        *(
            _parse_field(raw, field.dataType).alias(field.name)
            for raw, field in zip(raw_values, target_schema)
        )
    )
    problem = (
        when(col("data").isNull(), f"longer than {most_bytes} bytes")
        .when(col("record").isNull(), f"not {source.encoding}")
        .when(col("width").isNull(), "the header can't be read")
        .when(col("fields").isNull(), "misplaced quote")
        .when(size("fields") != col("width"), "wrong number of fields")
    )
    for raw, field in zip(raw_values, target_schema):
        parse_failed = col("values")[field.name].isNull() & ~raw.isin("", '""')
        problem = problem.when(raw.isNull(), f"no column {field.name}")
        problem = problem.when(
            parse_failed, f"{field.name} is no {field.dataType.typeName()}"
        )
    validated = with_columns_evaluated_once(records, values=values).withColumn(
        "problem", problem
    )
    raw_record = coalesce("record", make_valid_utf8(col("data").cast("string")))
    return validated.withColumn(
        "record", when(col("problem").isNotNull(), raw_record)
    ).select("values", *PROVENANCE_COLUMNS)


def require_valid_records(records: DataFrame) -> DataFrame:
    """Expand the `values` from `read_quoted_records` into columns, failing on the first malformed record.

    Intended for readers that have no way to report malformed records.
    """
    message = format_string("Record %d of %s: %s", "record_no", "file_path", "problem")
    valid_values = when(col("problem").isNull(), col("values")).otherwise(
        raise_error(message)
    )
    return records.select(inline(array(valid_values)))

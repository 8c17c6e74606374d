"""Read and parse records from text files.

Landed files are represented as rows of (file_path, modified_at, size_bytes, body). Their parsers run without
a shuffle and preserve `file_path` and `modified_at` so records can be traced to their source and ordered.
"""

import codecs
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    convert_timezone,
    decode,
    endswith,
    explode,
    from_json,
    get,
    left,
    length,
    lit,
    make_valid_utf8,
    nullif,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_like,
    replace,
    size,
    split,
    substr,
    substring,
    transform,
    translate,
    try_validate_utf8,
    url_decode,
    when,
)

from terraloom.filesystem import StoragePath
from terraloom.functions import ColumnOrName, let
from terraloom.functions.numbers import to_integer, to_number
from terraloom.functions.text import lines
from terraloom.operators.columns import with_columns_evaluated_once
from terraloom.sources.listing import read_skipped_files

FILE_METADATA_COLUMNS = ("file_path", "modified_at")

# RFC 4180. A field is quoted only if it starts with a quote; embedded quotes are escaped by doubling.
_QUOTED = r'"(?:[^"]++|"")*+"'
_CSV_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_CSV_RECORD = rf"(?!\z)({_CSV_FIELD}(?:,{_CSV_FIELD})*+)(?:\r?\n|\z)"
# Strict variants that reject unclosed quotes and text after a closing quote.
_STRICT_FIELD = rf'(?:{_QUOTED}|(?!")(?:[^,\r\n]++|\r(?!\n))*+)'
_STRICT_FILE = rf"\A(?:(?!\z){_STRICT_FIELD}(?:,{_STRICT_FIELD})*+(?:\r?\n|\z))*+\z"


def decoded(data: Column, encoding: str) -> Column:
    """Decode bytes to a string, or null if they are invalid. Supports UTF-8 and single-byte extensions of ASCII."""
    if codecs.lookup(encoding).name == "utf-8":
        return try_validate_utf8(data.cast("string"))
    latin1_chars, target_chars = (
        bytes(range(256)).decode(name, errors="replace")
        for name in ("latin-1", encoding)
    )
    if len(target_chars) != 256 or target_chars[:128] != latin1_chars[:128]:
        raise ValueError(
            f"{encoding} is neither UTF-8 nor an extension of ASCII with one byte per character."
        )
    text = translate(decode(data, "ISO-8859-1"), latin1_chars[128:], target_chars[128:])
    return when(~text.contains("\N{REPLACEMENT CHARACTER}"), text)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str,
    separator: str = ",",
    header: bool = True,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read large delimited files with one record per line, split across tasks. Malformed fields become null.

    A header must match the schema's columns in order, so a layout change fails instead of shifting values.
    """
    return spark.read.csv(
        path,
        schema,
        separator,
        encoding,
        escape='"',
        header=header,
        enforceSchema=False,
    )


def _relative_path(spark: SparkSession, root: str, path: Column) -> Column:
    return substr(path, lit(len(StoragePath(spark, root).uri().rstrip("/")) + 2)).alias(
        "file_path"
    )


def read_folder(
    spark: SparkSession, root: str, pattern: str = "*", encoding: str = "UTF-8"
) -> DataFrame:
    """Recursively read files whose names match `pattern` as landed files, with paths relative to `root`.

    `body` is null for files that can't be decoded. A missing folder yields an empty DataFrame.
    """
    files = read_skipped_files(spark, root, pattern)
    if StoragePath(spark, root).exists():
        binary_files = (
            spark.read.format("binaryFile")
            .options(recursiveFileLookup=True, pathGlobFilter=pattern)
            .load(root)
        )
        modified_at = convert_timezone(None, lit("UTC"), "modificationTime")
        columns = (
            _relative_path(spark, root, col("path")),
            modified_at,
            "length",
            "content",
        )
        files = files.union(binary_files.filter(col("length") > 0).select(*columns))
    return files.withColumn("body", decoded(col("content"), encoding)).drop("content")


def strip_suffix(data: Column, character: str) -> Column:
    """Remove one trailing ASCII `character` from binary data, if present."""
    return substr(
        data, lit(1), length(data) - endswith(data, lit(character.encode())).cast("int")
    )


def read_file_pieces(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Read a file, or all files under a folder, as (file_path, split, piece), splitting the bytes on `separator`.

    Large files are split across tasks. `split` is the input split's byte offset; pieces within a split are in order.
    """
    # These paths are URIs, so escape literal plus signs to stop url_decode from turning them into spaces.
    file_path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B"))).alias(
        "file_path"
    )
    pieces = spark.read.text(path, lineSep=separator, recursiveFileLookup=True)
    split_offset = col("_metadata.file_block_start")
    piece = col("value").cast("binary")
    return pieces.select(file_path, split_offset.alias("split"), piece.alias("piece"))


def read_folder_pieces(spark: SparkSession, root: str, separator: str) -> DataFrame:
    """Like `read_file_pieces`, with paths relative to `root`.

    Each hidden file is read as a single piece. A missing folder yields an empty DataFrame.
    """
    hidden_files = read_skipped_files(spark, root).filter(col("size_bytes") > 0)
    whole_file_piece = strip_suffix(col("content"), separator).alias("piece")
    hidden_pieces = hidden_files.select(
        "file_path", lit(0).cast("bigint").alias("split"), whole_file_piece
    )
    if not StoragePath(spark, root).exists():
        return hidden_pieces
    relative_path = _relative_path(spark, root, col("file_path"))
    return hidden_pieces.union(
        read_file_pieces(spark, root, separator).select(relative_path, "split", "piece")
    )


def read_lines(spark: SparkSession, root: str, encoding: str = "UTF-8") -> DataFrame:
    """Read all files under `root` as unordered (file_path, line) rows. Large files are split across tasks.

    Bytes that can't be decoded are replaced with U+FFFD.
    """

    def decode_lossy(data: Column) -> Column:
        return coalesce(decoded(data, encoding), make_valid_utf8(data.cast("string")))

    line_rows = read_skipped_files(spark, root).select(
        "file_path", explode(lines(decode_lossy(col("content")))).alias("line")
    )
    if StoragePath(spark, root).exists():
        relative_path = _relative_path(spark, root, col("file_path"))
        raw_lines = read_file_pieces(spark, root, "\n").select(
            relative_path, decode_lossy(col("piece")).alias("line")
        )
        line = col("line")
        line_rows = line_rows.union(
            raw_lines.withColumn(
                "line", left(line, length(line) - line.endswith("\r").cast("int"))
            )
        )
    return line_rows


def explode_lines(files: DataFrame) -> DataFrame:
    """Explode each file into one row per `line`, with a 1-based `line_no`."""
    exploded = files.select(
        *FILE_METADATA_COLUMNS, posexplode(lines("body")).alias("line_no", "line")
    )
    return exploded.withColumn("line_no", col("line_no") + 1)


def cast_field(text: Column, data_type: str) -> Column:
    if data_type == "string":
        return nullif(text, lit(""))
    return to_number(text) if data_type == "double" else to_integer(text, data_type)


def _with_typed_fields(
    df: DataFrame, fields: Column, schema: Mapping[str, str]
) -> DataFrame:
    typed_columns = {
        name: cast_field(get("_fields", i), data_type)
        for i, (name, data_type) in enumerate(schema.items())
    }
    fields_df = with_columns_evaluated_once(df, _fields=fields)
    return with_columns_evaluated_once(
        fields_df, n_fields=size("_fields"), **typed_columns
    ).drop("_fields")


def split_fields(
    text_lines: DataFrame, separator: str, schema: Mapping[str, str]
) -> DataFrame:
    """Split each unquoted `line` on the regex `separator` into the columns of `schema`, plus `n_fields`.

    `schema` maps column names to 'string', 'int', 'bigint' or 'double'. Fields that are missing, empty or can't
    be cast become null. Extra fields are ignored.
    """
    return _with_typed_fields(text_lines, split("line", separator), schema)


def _adapt_pattern_to_separator(pattern: str, separator: Column | None) -> Column:
    """Rewrite a regex for comma-separated text to use another single-character separator."""
    if separator is None:
        return lit(pattern)
    return replace(
        lit(pattern), lit(","), concat(lit(r"\x{"), F.hex(F.ascii(separator)), lit("}"))
    )


def is_strict_csv(body: ColumnOrName, separator: Column | None = None) -> Column:
    """Check that every quoted field is closed and followed directly by a separator or the end of its record."""
    return regexp_like(body, _adapt_pattern_to_separator(_STRICT_FILE, separator))


def split_csv_records(body: ColumnOrName, separator: Column | None = None) -> Column:
    """Split CSV text into records. Quoted fields may contain separators, quotes and line breaks."""
    return regexp_extract_all(body, _adapt_pattern_to_separator(_CSV_RECORD, separator))


def explode_csv_records(files: DataFrame) -> DataFrame:
    """Explode each file into one row per CSV `record`, with a 0-based `record_no`."""
    return files.select(
        *FILE_METADATA_COLUMNS,
        posexplode(split_csv_records("body")).alias("record_no", "record"),
    )


def parse_csv_fields(record: ColumnOrName, separator: Column | None = None) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.rlike(rf"^{_QUOTED}\z"), unescaped).otherwise(field)

    terminated_record = concat(record, lit(",") if separator is None else separator)
    return transform(
        regexp_extract_all(
            terminated_record,
            _adapt_pattern_to_separator(f"({_CSV_FIELD}),", separator),
        ),
        unquote,
    )


def split_csv_fields_strict(record: ColumnOrName, separator: str) -> Column:
    """Split a record into fields, preserving quotes. Return null for an unclosed quote or text after a closing one."""
    terminated_record = concat(record, lit(separator))

    def null_if_incomplete(fields: Column) -> Column:
        bytes_consumed = aggregate(
            fields, size(fields), lambda acc, field: acc + octet_length(field)
        )
        return when(bytes_consumed > octet_length(record), fields)

    return let(
        regexp_extract_all(
            terminated_record,
            _adapt_pattern_to_separator(rf"\G({_STRICT_FIELD}),", lit(separator)),
        ),
        null_if_incomplete,
    )


def unquoted(field: Column) -> Column:
    """Unquote a field from `split_csv_fields_strict`. An empty field becomes null, or an empty string if quoted."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).when(field != "", field)


def parse_csv_records(records: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Parse each `record` into typed columns as in `split_fields`, skipping the header (`record_no` 0)."""
    return _with_typed_fields(
        records.filter(col("record_no") > 0), parse_csv_fields("record"), schema
    )


def parse_csv_files(files: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Parse each file into numbered records, skipping the header and casting fields as in `split_fields`."""
    return parse_csv_records(explode_csv_records(files), schema)


def split_fixed_width_fields(
    line: ColumnOrName, widths: Mapping[str, int]
) -> dict[str, Column]:
    """Split a line into consecutive string fields of the given widths."""
    fields, start = {}, 1
    for name, width in widths.items():
        fields[name] = substring(line, start, width)
        start += width
    return fields


def parse_json_documents(files: DataFrame, schema: str) -> DataFrame:
    """Parse each file's body into `content`, which is null unless the entire body is JSON matching `schema`."""
    # Spark ignores text after the first value and coerces an object to a one-element array. An envelope catches both.
    envelope = from_json(
        concat(lit('{"content":'), "body", lit(',"complete":true}')),
        f"content {schema}, complete boolean",
        {"allowSingleQuotes": "false"},
    )
    content = when(col("envelope.complete"), col("envelope.content"))
    return with_columns_evaluated_once(files, envelope=envelope).select(
        *FILE_METADATA_COLUMNS, content.alias("content")
    )


def unreadable(documents: DataFrame) -> DataFrame:
    """Return the files for which `parse_json_documents` produced null content."""
    return documents.filter(col("content").isNull()).select(*FILE_METADATA_COLUMNS)

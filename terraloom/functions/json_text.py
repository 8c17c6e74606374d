"""Strict JSON parsing with no partial results."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, lit, when
from pyspark.sql.types import DataType, StructType

from terraloom.functions import ColumnOrName, let


def parse_json_strict(text: ColumnOrName, schema: DataType | str) -> Column:
    """Parse a JSON string, returning null unless the entire string is valid JSON and matches the schema.

    Spark's parser ignores content after the first value, accepts an object as a single-element array, and silently
    skips fields of the wrong type. Wrapping the text in an envelope object detects all three cases.
    """
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    envelope = from_json(
        concat(lit('{"content":'), text, lit(',"complete":true}')),
        StructType()
        .add("content", schema)
        .add("complete", "boolean")
        .add("unfit", "string"),
        {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "unfit"},
    )
    return let(
        envelope,
        lambda parsed: when(parsed.complete & parsed.unfit.isNull(), parsed.content),
    )

"""Format conversations as training texts with a loss mask, and parse them back, using only column expressions.

Consecutive turns with the same role are merged into one *message*, in which each keeps its own delimiter:

    ### user<text>Hello<text>Anyone there?</turn>
    ### assistant<text>Yes.</turn>

A fold with an array accumulator copies the accumulator at every step. Long arrays are therefore folded in chunks
of about sqrt(n) elements, so a conversation of n turns costs O(n^1.5) element copies instead of O(n^2).
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    greatest,
    lit,
    make_valid_utf8,
    regexp_replace,
    replace,
    sequence,
    sha2,
    sort_array,
    sqrt,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    zip_with,
)

from terraloom.functions import ColumnOrName, as_column, let
from terraloom.functions.text import null_to_empty
from terraloom.llm.batches import carried
from terraloom.operators.columns import with_columns_evaluated_once

_ESCAPE = "\\"
_OUTPUT_COLUMNS = ("formatted", "loss_spans", "n_messages")


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that open a message, precede each of its texts and close it. A line break follows.

    Where a role or text holds one of them, a backslash is put after its first character, and backslashes of
    its own are doubled. No control string is left, so neither a reader nor a tokenizer can mistake text for one.
    """

    opening: str = "### "
    before_text: str = "<text>"
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        delimiters = astuple(self)
        if any(
            len(delimiter) < 2 or _ESCAPE in delimiter or "\n" in delimiter
            for delimiter in delimiters
        ):
            raise ValueError(
                "A control string needs two characters or more, and no backslash or line break."
            )
        has_nested = any(inner in outer for inner, outer in permutations(delimiters, 2))
        if has_nested or any(
            b.startswith(a[i:])
            for a, b in product(delimiters, delimiters)
            for i in range(1, len(a))
        ):
            raise ValueError(
                "Control strings must not overlap each other or themselves."
            )

    def escaped(self, text: Column) -> Column:
        text = replace(text, lit(_ESCAPE), lit(2 * _ESCAPE))
        for delimiter in astuple(self):
            text = replace(
                text, lit(delimiter), lit(delimiter[0] + _ESCAPE + delimiter[1:])
            )
        return text


def unescaped(text: Column) -> Column:
    return when(
        text.contains(_ESCAPE), regexp_replace(text, r"(?s)\\(.)", "$1")
    ).otherwise(text)


def _drop_last(values: Column) -> Column:
    return F.slice(values, 1, F.size(values) - 1)


def _drop_first(values: Column) -> Column:
    return F.slice(values, 2, F.size(values))


def _chunk_array(values: Column) -> Column:
    chunk_size = greatest(sqrt(F.size(values)).cast("int"), lit(16))
    starts = when(
        F.size(values) > 0, sequence(lit(1), F.size(values), chunk_size)
    ).otherwise(array())
    return transform(starts, lambda start: F.slice(values, start, chunk_size))


def _exclusive_prefix_sums(sizes: Column) -> Column:
    def append_sum(sums: Column, size: Column) -> Column:
        return array_append(sums, element_at(sums, -1) + size)

    def scan(values: Column, start: Column) -> Column:
        sums = array(start).cast("array<int>")
        return aggregate(values, sums, append_sum, _drop_last)

    chunk_totals = transform(
        _chunk_array(sizes),
        lambda chunk: aggregate(chunk, lit(0), lambda acc, n: acc + n),
    )
    return flatten(zip_with(_chunk_array(sizes), scan(chunk_totals, lit(0)), scan))


def merge_consecutive_turns(turns: ColumnOrName) -> Column:
    """Merge consecutive turns with the same role, from array<struct<role, text>> to array<struct<role, texts>>."""

    def make_message_array(role: Column, texts: Column) -> Column:
        return array(struct(role.alias("role"), texts.alias("texts")))

    def merge_messages(left: Column, right: Column) -> Column:
        last = try_element_at(left, lit(-1))
        first = right[0]
        boundary_message = make_message_array(
            last.role, concat(last.texts, first.texts)
        )
        merged = concat(_drop_last(left), boundary_message, _drop_first(right))
        return when(last.role == first.role, merged).otherwise(concat(left, right))

    def fold(arrays: Column) -> Column:
        return aggregate(
            arrays,
            array().cast("array<struct<role: string, texts: array<string>>>"),
            merge_messages,
        )

    def fold_chunk(chunk: Column) -> Column:
        return fold(
            transform(
                chunk, lambda turn: make_message_array(turn.role, array(turn.text))
            )
        )

    return fold(transform(_chunk_array(as_column(turns)), fold_chunk))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    key: Sequence[str] = ("conv_id",),
) -> DataFrame:
    """Aggregate (key, turn, role, text) rows into one (key, formatted, loss_spans, n_messages) row per conversation.

    `loss_spans` holds the zero-based `start` and the `length`, in code points, of each text whose role is in
    `loss_roles`. Turns are ordered by `turn` (nulls first), then by role and text; duplicate rows are separate turns.
    Null roles and texts are treated as empty, invalid UTF-8 is replaced with U+FFFD, and texts are never truncated.
    A null key is grouped like any other key, other columns are ignored, and empty input gives empty output.

    Rows are shuffled once, and duplicate conversations are distributed across partitions by their keys. Each
    conversation becomes a single string and must fit in one row. To format unbounded logs in windows, add a column
    such as `turn div 100` to the key.
    """

    def build_segments(message: Column) -> Column:
        """Each text with the control strings before and after it."""
        header = concat(
            lit(template.opening),
            template.escaped(message.role),
            lit(template.before_text),
        )
        return transform(
            message.texts,
            lambda text, index: struct(
                when(index == 0, header).otherwise(template.before_text).alias("head"),
                template.escaped(text).alias("text"),
                when(index == F.size(message.texts) - 1, template.closing + "\n")
                .otherwise("")
                .alias("tail"),
                message.role.isin(list(loss_roles)).alias("is_learnt"),
            ),
        )

    def build_loss_span(segment: Column, offset: Column) -> Column:
        start = offset + F.length(segment.head)
        length = F.length(segment.text)
        return when(
            segment.is_learnt, struct(start.alias("start"), length.alias("length"))
        )

    turn = struct(
        "turn",
        *(
            make_valid_utf8(null_to_empty(name)).alias(name)
            for name in ("role", "text")
        ),
    )
    grouped_df = turns.groupBy(carried(key, _OUTPUT_COLUMNS)).agg(
        sort_array(collect_list(turn)).alias("turns")
    )
    merged_df = with_columns_evaluated_once(
        grouped_df, messages=merge_consecutive_turns("turns")
    )
    segments_df = with_columns_evaluated_once(
        merged_df,
        pieces=flatten(transform("messages", build_segments)),
        n_messages=F.size("messages"),
    )
    rendered = transform(
        "pieces", lambda segment: concat(segment.head, segment.text, segment.tail)
    )
    offsets = let(transform(rendered, F.length), _exclusive_prefix_sums)
    spans = array_compact(zip_with("pieces", offsets, build_loss_span))
    return with_columns_evaluated_once(
        segments_df, formatted=array_join(rendered, ""), loss_spans=spans
    ).select("carried.*", *_OUTPUT_COLUMNS)


def parse_turns(
    formatted: ColumnOrName, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Parse a formatted conversation back into its array of struct<role, text>."""

    def split(text: ColumnOrName, delimiter: str) -> Column:
        return F.split(text, rf"\Q{delimiter}\E")

    def parse_message(fields: Column) -> Column:
        role = unescaped(substr(fields[0], lit(len(template.opening) + 1))).alias(
            "role"
        )
        return transform(
            _drop_first(fields),
            lambda text: struct(role, unescaped(text).alias("text")),
        )

    messages = _drop_last(split(formatted, template.closing + "\n"))
    return flatten(
        transform(
            transform(messages, lambda text: split(text, template.before_text)),
            parse_message,
        )
    )


def extract_loss_texts(formatted: ColumnOrName, spans: ColumnOrName) -> Column:
    """Extract and unescape the texts covered by the loss mask.

    Locating a code point requires a linear scan, so the substring for each chunk of spans is extracted first.
    """

    def extract_texts(chunk: Column) -> Column:
        start = chunk[0].start
        last = element_at(chunk, -1)
        return let(
            substr(as_column(formatted), start + 1, last.start + last.length - start),
            lambda substring: transform(
                chunk,
                lambda span: substr(substring, span.start - start + 1, span.length),
            ),
        )

    return transform(
        flatten(transform(_chunk_array(as_column(spans)), extract_texts)), unescaped
    )


def compute_round_trip_stats(
    df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Replace the texts and masks from `format_conversations` with counts and checksums for verifying completeness.

    These are `n_turns` and `turns_sha256`, computed over role, LF, text, LF for each parsed turn; `loss_chars` and
    `loss_sha256`, computed over the loss texts concatenated without a separator; and `formatted_chars`.
    """
    passthrough = carried(df.columns, _OUTPUT_COLUMNS)
    loss_text = array_join(extract_loss_texts("formatted", "loss_spans"), "")
    parsed_df = with_columns_evaluated_once(
        df.select(passthrough, *_OUTPUT_COLUMNS),
        turns=parse_turns("formatted", template),
        learnt=loss_text,
    )
    serialized_turns = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return parsed_df.select(
        "carried.*",
        F.size("turns").cast("long").alias("n_turns"),
        sha2(array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        col("n_messages").cast("long"),
    )

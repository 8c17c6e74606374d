"""Text functions for line splitting, tokenization, key generation and HTML stripping."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    concat_ws,
    instr,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    translate,
    trim,
    when,
)

from terraloom.functions import ColumnOrName, as_column

# HTML character references to decode. The ampersand comes last to prevent double decoding.
CHARACTER_REFERENCES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": "\u00a0",
    "&amp;": "&",
}
_WORD_CHARACTER = r"[\p{L}\p{M}\p{Nd}]"


def lines(text: ColumnOrName) -> Column:
    """Split text into lines on LF or CRLF. A trailing newline does not add an empty line."""
    text = as_column(text)
    normalized = replace(text, lit("\r\n"), lit("\n"))
    stripped = when(
        text.endswith("\n"), left(normalized, length(normalized) - 1)
    ).otherwise(normalized)
    return when(text != "", split(stripped, "\n")).otherwise(array())


def words(text: ColumnOrName) -> Column:
    """Tokenize text into maximal runs of Unicode letters, marks and digits."""
    return regexp_extract_all(text, lit(f"{_WORD_CHARACTER}+"), 0)


def plain_words(text: ColumnOrName) -> Column:
    """Return the `words` that contain only ASCII letters, lowercased."""
    # The second alternative consumes any other word in full, leaving the capture group empty.
    ascii_word_pattern = f"(?=[A-Za-z]++(?!{_WORD_CHARACTER}))([A-Za-z]++)"
    matches = regexp_extract_all(text, lit(f"{ascii_word_pattern}|{_WORD_CHARACTER}++"))
    return transform(array_remove(matches, ""), lower)


def null_to_empty(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def make_uid(*parts: ColumnOrName) -> Column:
    """Join the parts with '_'. Nulls become empty strings so the other parts keep their positions."""
    return concat_ws(
        "_", *(null_to_empty(as_column(part).cast("string")) for part in parts)
    )


def match_key(name: ColumnOrName) -> Column:
    """Normalize a name so spelling variants match: lowercase it, remove spaces and use straight apostrophes."""
    return translate(lower(name), "\u2019 ", "'")


def extract_after_colon(line: ColumnOrName) -> Column:
    """Extract the trimmed value from a 'label: value' line, splitting on the first colon only."""
    return trim(substr(as_column(line), instr(line, ":") + 1))


def strip_comments(html: ColumnOrName) -> Column:
    return regexp_replace(html, r"(?s)<!--.*?-->", "")


def strip_tags(html: ColumnOrName) -> Column:
    """Remove HTML tags and decode common character references once."""
    text = regexp_replace(html, r"<[A-Za-z/!][^>]*+>", "")
    for encoded, character in CHARACTER_REFERENCES.items():
        text = replace(text, lit(encoded), lit(character))
    return text


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Collapse each run of spaces, tabs and newlines into a single space, and trim the result."""
    return trim(regexp_replace(text, r"[ \t\r\n]+", " "))

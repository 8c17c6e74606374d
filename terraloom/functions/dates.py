"""Date and timestamp functions. Timestamps are `timestamp_ntz` values in UTC, independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    call_function,
    coalesce,
    concat,
    concat_ws,
    convert_timezone,
    date_add,
    dayofyear,
    expr,
    least,
    lit,
    lower,
    lpad,
    regexp_extract,
    replace,
    rpad,
    substr,
    substring,
    substring_index,
    timestamp_micros,
    trim,
    try_make_timestamp_ntz,
    unix_millis,
    when,
)

from terraloom.functions import ColumnOrName, as_column

MONTH_ABBREVIATIONS = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]
# Two-digit years at or above the pivot map to 19xx, the rest to 20xx.
CENTURY_PIVOT = 70

_DATE = r"\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def timestamp_literal(value: date | datetime) -> Column:
    return lit(value.isoformat()).cast("timestamp_ntz")


def timestamp_to_date(instant: ColumnOrName) -> Column:
    return as_column(instant).cast("date")


def epoch_micros(instant: ColumnOrName) -> Column:
    elapsed = as_column(instant).cast("timestamp_ntz") - timestamp_literal(
        date(1970, 1, 1)
    )
    return call_function("div", elapsed, expr("INTERVAL 1 MICROSECOND"))


def timestamp_from_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of `epoch_micros`."""
    return timestamp_literal(date(1970, 1, 1)) + as_column(micros) * expr(
        "INTERVAL 1 MICROSECOND"
    )


def epoch_millis(instant: ColumnOrName) -> Column:
    """Convert a timestamp to epoch milliseconds. Dates are treated as midnight."""
    return unix_millis(timestamp_micros(epoch_micros(instant)))


def format_iso_timestamp(instant: ColumnOrName, *, millis: bool = False) -> Column:
    """Format a timestamp as ISO 8601, e.g. 2017-12-08T15:16:03Z, or 2017-12-08T15:16:03.000Z with `millis`."""
    iso_text = replace(as_column(instant).cast("string"), lit(" "), lit("T"))
    if not millis:
        return concat(substring_index(iso_text, ".", 1), lit("Z"))
    fraction = rpad(substr(iso_text, lit(21)), 3, "0")
    return concat(substring(iso_text, 1, 19), lit("."), fraction, lit("Z"))


def try_make_timestamp(
    year: ColumnOrName,
    month: ColumnOrName | int = 1,
    day: ColumnOrName | int = 1,
    hour: ColumnOrName | int = 0,
    minute: ColumnOrName | int = 0,
    second: ColumnOrName | int = 0,
) -> Column:
    """Build a timestamp from its parts. Return null if any is null or invalid, or the year is outside 1 to 9999."""
    parts = [
        lit(part) if isinstance(part, int) else as_column(part)
        for part in (year, month, day, hour, minute, second)
    ]
    in_range = parts[0].between(1, 9999) & (parts[5] >= 0) & (parts[5] < 60)
    return when(in_range, try_make_timestamp_ntz(*parts))


def month_number(name: ColumnOrName) -> Column:
    """Return 1 to 12 if the text starts with a three-letter English month abbreviation (case-insensitive), else 0."""
    return array_position(lit(MONTH_ABBREVIATIONS), lower(substring(name, 1, 3))).cast(
        "int"
    )


def expand_two_digit_year(year: Column) -> Column:
    """Expand a two-digit year to four digits using `CENTURY_PIVOT`."""
    return year + when(year >= CENTURY_PIVOT, 1900).otherwise(2000)


def _extract_int(text: Column, start: int, length: int = 2) -> Column:
    return substring(text, start, length).try_cast("int")


def _parse_iso_timestamp(text: Column, second: Column) -> Column:
    return try_make_timestamp(
        _extract_int(text, 1, 4),
        *(_extract_int(text, start) for start in (6, 9, 12, 15)),
        second,
    )


def parse_iso_date_prefix(text: ColumnOrName) -> Column:
    """Parse a leading yyyy-MM-dd date, returning null if it is missing or invalid."""
    text = as_column(text)
    midnight = try_make_timestamp(
        _extract_int(text, 1, 4), _extract_int(text, 6), _extract_int(text, 9)
    )
    return when(text.rlike(f"^{_DATE}"), timestamp_to_date(midnight))


def parse_short_english_date(text: ColumnOrName) -> Column:
    """Parse a dd-MMM-yy date such as 05-Mar-16."""
    text = as_column(text)
    midnight = try_make_timestamp(
        expand_two_digit_year(_extract_int(text, 8)),
        month_number(substring(text, 4, 3)),
        _extract_int(text, 1),
    )
    return when(text.rlike(r"^\d\d-[A-Za-z]{3}-\d\d\z"), timestamp_to_date(midnight))


def parse_iso_seconds(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with second precision, such as 2017-12-08T05:00:00Z."""
    text = as_column(text)
    return when(
        text.rlike(rf"^{_DATE}T{_TIME}Z\z"),
        _parse_iso_timestamp(text, _extract_int(text, 18)),
    )


def parse_iso_millis(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with millisecond precision, such as 2017-12-08T05:00:00.000Z."""
    text = as_column(text)
    second = substring(text, 18, 6).try_cast("decimal(8,6)")
    return when(
        text.rlike(rf"^{_DATE}T{_TIME}\.\d\d\dZ\z"), _parse_iso_timestamp(text, second)
    )


def parse_decimal_year(text: ColumnOrName) -> Column:
    """Parse a decimal year such as 2016.250 into a timestamp, to the nearest second and accounting for leap years."""
    text = as_column(text)
    year = _extract_int(text, 1, 4)
    fraction = substr(text, lit(5)).try_cast("decimal(26,25)")
    seconds = F.round(
        fraction * (dayofyear(try_make_timestamp(year, 12, 31)) * 86400)
    ).cast("bigint")
    return try_make_timestamp(year) + seconds * expr("INTERVAL 1 SECOND")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse text into a UTC timestamp. Return null unless the trimmed text fully matches a supported format.

    Supported formats are yyyy, yyyyMM, yyyyMMdd, yyyy-MM-dd, 'yyyy-MM-dd HH:mm:ss', ISO 8601 with 'Z' or an offset
    like -08:00, dates like 05-Mar-16 and decimal years like 2016.250.
    """
    text = trim(text)
    padded = concat(text, lit("0101"))
    offset_sign = when(substring(text, 20, 1) == "-", -1).otherwise(1)
    offset_minutes = coalesce(
        offset_sign * (_extract_int(text, 21) * 60 + _extract_int(text, 24)), lit(0)
    )
    return (
        when(
            text.rlike(rf"^{_DATE}\z"),
            parse_iso_date_prefix(text).cast("timestamp_ntz"),
        )
        .when(
            text.rlike(
                rf"^{_DATE}(?: {_TIME}|T{_TIME}(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d))\z"
            ),
            _parse_iso_timestamp(text, _extract_int(text, 18))
            - offset_minutes * expr("INTERVAL 1 MINUTE"),
        )
        .when(
            text.rlike(r"^\d{4}(?:\d\d){0,2}\z"),
            try_make_timestamp(
                _extract_int(padded, 1, 4),
                _extract_int(padded, 5),
                _extract_int(padded, 7),
            ),
        )
        .when(text.rlike(r"^\d{4}\.\d+\z"), parse_decimal_year(text))
        .otherwise(parse_short_english_date(text).cast("timestamp_ntz"))
    )


def time_axis_date(units: ColumnOrName, offset: ColumnOrName) -> Column:
    """Compute a raster band's date from its 'days since yyyy-MM-dd' units and its offset, truncated toward zero."""
    prefix = "days since "
    units = as_column(units)
    offset = as_column(offset)
    origin = parse_iso_date_prefix(substring(units, len(prefix) + 1, 10))
    # The bound excludes NaN and offsets that would overflow the date type.
    return when(
        units.startswith(prefix) & (F.abs(offset) < 1e8),
        date_add(origin, offset.try_cast("int")),
    )


def loose_time_axis_date(units: ColumnOrName, offset: ColumnOrName) -> Column:
    """Like `time_axis_date`, for units in any case and without padding too, such as ' Days since 1800-1-1'."""
    pattern = r"(?i)\A *days since (\d{1,4})-(\d\d?)-(\d\d?)(?!\d)"
    parts = (
        lpad(regexp_extract(units, pattern, i + 1), width, "0")
        for i, width in enumerate((4, 2, 2))
    )
    return time_axis_date(concat(lit("days since "), concat_ws("-", *parts)), offset)


def zone_offset(local_ts: Column, zone: Column) -> Column:
    """Return the UTC offset, in seconds, of a valid time zone at a local timestamp.

    Ambiguous or nonexistent times at a transition (e.g. DST) use the smaller of the offsets before and after it.
    """
    utc = lit("UTC")
    one_second = expr("INTERVAL 1 SECOND")

    def offset_at(instant: Column) -> Column:
        return convert_timezone(utc, zone, instant) - instant

    # This conversion uses the pre-transition offset, which is the larger one only for ambiguous times.
    utc_ts = convert_timezone(zone, utc, local_ts)
    next_day_offset = offset_at(utc_ts + expr("INTERVAL 1 DAY"))
    min_offset = least(
        local_ts - utc_ts,
        when(offset_at(local_ts - next_day_offset) == next_day_offset, next_day_offset),
    )
    return call_function("div", min_offset, one_second)

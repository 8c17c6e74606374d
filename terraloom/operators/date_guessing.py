"""Heuristic date parsing for free-form English text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    col,
    lit,
    lower,
    nullifzero,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    when,
)

from terraloom.functions.dates import (
    timestamp_to_date,
    expand_two_digit_year,
    try_make_timestamp,
    month_number,
)
from terraloom.operators.columns import with_columns_evaluated_once
from terraloom.operators.joins import skew_safe_join
from terraloom.scratch import stage

# Start month of each season in the northern hemisphere.
SEASON_MONTHS = {"spring": 3, "summer": 6, "autumn": 9, "fall": 9, "winter": 12}

_YEAR = r"(?<!\d)(1[5-9]\d\d|20\d\d)(?!\d)"
_YEAR_FIRST = r"(?<!\d)(\d{4})[-/.](\d\d?)(?:[-/.](\d\d?))?(?!\d)"
_YEAR_LAST = r"(?<![\d/.-])(\d\d?)([-/.])(\d\d?)\2(\d{4}|\d\d)(?!\d)"
_MONTH = (
    r"(?<![a-z])(jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?"
    r"|sep(?:t|tember)?|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?)\.?"
)
_DAY = r"(?<!\d)(\d\d?)(?:st|nd|rd|th)?"
_SEPARATOR = r"(?: of |[ ,/-]+)"
_TEXTUAL_DATE = (
    rf"(?:{_DAY}{_SEPARATOR}?)?{_MONTH}{_SEPARATOR}?(?:{_DAY}{_SEPARATOR})?{_YEAR}"
)
_AM_PM = r" ?[ap]\.?m\b\.?"
_TIME_ZONE = (
    r"(?:z\b| ?(?:utc|gmt|[cemp][sd]t|[cew]es?t)\b| ?[+-](?:0\d|1[0-4]):?[03]0\b)"
)
_TIME_OF_DAY = rf"(?:\bat )?(?<!\d)\d\d?(?::\d\d(?::\d\d(?:\.\d+)?)?(?:{_AM_PM})?|{_AM_PM}){_TIME_ZONE}?"
# Counts and measurements, which must not be parsed as years.
_AMOUNT = (
    r"[$€£#]\s?\d++|(?<![\d/.-])\d++ ?(?:%|(?:ha|hectares|acres|km2?|mm?|metres|meters|ft|feet|kg|tons|tonnes|mw"
    r"|people|persons|families|homes|houses|dead|deaths|injured)\b)"
)


def _extract_date_candidates(text: Column) -> dict[str, Column]:
    def extract_str(pattern: str, group: int = 1) -> Column:
        return regexp_extract(text, pattern, group)

    def extract_int(pattern: str, group: int = 1) -> Column:
        return extract_str(pattern, group).try_cast("int")

    trailing_year = extract_int(_YEAR_LAST, 4)
    trailing_year = when(
        trailing_year < 100, expand_two_digit_year(trailing_year)
    ).otherwise(trailing_year)
    first = extract_int(_YEAR_LAST, 1)
    second = extract_int(_YEAR_LAST, 3)
    # For an invalid date like 31/02/2015, keep the month if only one of the two numbers is a valid month.
    first_is_month = first.between(1, 12)
    second_is_month = second.between(1, 12)
    inferred_month = when(first_is_month & ~second_is_month, first).when(
        second_is_month & ~first_is_month, second
    )
    years = array_append(
        regexp_extract_all(text, lit(_YEAR)).cast("array<int>"), trailing_year
    )
    return {
        "day_first": try_make_timestamp(trailing_year, second, first),
        "month_first": try_make_timestamp(trailing_year, first, second),
        "separator": extract_str(_YEAR_LAST, 2),
        "month_year": coalesce(
            extract_int(_TEXTUAL_DATE, 4), extract_int(_YEAR_FIRST, 1), trailing_year
        ),
        "month": coalesce(
            nullifzero(month_number(extract_str(_TEXTUAL_DATE, 2))),
            extract_int(_YEAR_FIRST, 2),
            inferred_month,
        ),
        "day": coalesce(
            extract_int(_TEXTUAL_DATE, 3),
            extract_int(_TEXTUAL_DATE, 1),
            extract_int(_YEAR_FIRST, 3),
        ),
        "quarter": extract_int(r"(?<![a-z])q([1-4])(?!\d)"),
        "season": extract_str(rf"\b({'|'.join(SEASON_MONTHS)})\b"),
        "year": coalesce(
            extract_int(rf"\b(?:in|of|since|during) {_YEAR}"),
            extract_int(rf"(?=19|20){_YEAR}"),
            extract_int(_YEAR),
        ),
        "n_years": size(array_distinct(array_compact(years))),
    }


def guess_dates(
    df: DataFrame, text_col: str, source_cols: Sequence[str], southern: Column
) -> DataFrame:
    """Parse a date from `text_col` and add the `guessed_date`, `resolution` and `ambiguous` columns.

    Times of day and amounts like '1500 ha' are stripped first. The valid candidate with the finest resolution is
    used: a day, then the start of a month, quarter, season or year. Seasons shift by six months where `southern`
    is true. Text without a year gives a null date and resolution. A date is ambiguous if day and month could be
    swapped, if the text contains several years, or if its day or month is invalid.

    Ambiguous day/month order is resolved by majority vote among the unambiguous rows with the same
    `source_cols` and separator. Ties default to day first.
    """
    parsed = col("_clue")
    cleaned_df = with_columns_evaluated_once(
        df, _plain=regexp_replace(lower(text_col), f"{_TIME_OF_DAY}|{_AMOUNT}", " ")
    )
    date_parts = struct(
        *(
            column.alias(name)
            for name, column in _extract_date_candidates(col("_plain")).items()
        )
    )
    parsed_df = stage(cleaned_df.select(*df.columns, date_parts.alias("_clue")))
    parsed_df = parsed_df.withColumn("_habit", struct(*source_cols, "_clue.separator"))
    votes = parsed.month_first.isNotNull().cast(
        "int"
    ) - parsed.day_first.isNotNull().cast("int")
    date_order_df = parsed_df.groupBy("_habit").agg(
        (F.sum(votes) > 0).alias("_month_first")
    )

    northern_month = coalesce(
        *(when(parsed.season == name, month) for name, month in SEASON_MONTHS.items())
    )
    candidates = [
        (
            "day",
            coalesce(
                when(col("_month_first"), parsed.month_first),
                parsed.day_first,
                parsed.month_first,
            ),
        ),
        ("day", try_make_timestamp(parsed.month_year, parsed.month, parsed.day)),
        ("month", try_make_timestamp(parsed.month_year, parsed.month)),
        ("quarter", try_make_timestamp(parsed.year, 3 * parsed.quarter - 2)),
        (
            "season",
            try_make_timestamp(
                parsed.year,
                when(southern, (northern_month + 5) % 12 + 1).otherwise(northern_month),
            ),
        ),
        ("year", try_make_timestamp(parsed.year)),
    ]
    day_ts = coalesce(candidates[0][1], candidates[1][1])
    month_ts = candidates[2][1]
    has_day = parsed.day.isNotNull() | (parsed.separator != "")
    is_invalid = day_ts.isNull() & (
        has_day | (parsed.month.isNotNull() & month_ts.isNull())
    )
    is_ambiguous = (
        (parsed.day_first != parsed.month_first) | (parsed.n_years > 1) | is_invalid
    )
    return skew_safe_join(parsed_df, stage(date_order_df), ["_habit"]).select(
        *df.columns,
        timestamp_to_date(coalesce(*(ts for _, ts in candidates))).alias(
            "guessed_date"
        ),
        coalesce(*(when(ts.isNotNull(), name) for name, ts in candidates)).alias(
            "resolution"
        ),
        coalesce(is_ambiguous, lit(False)).alias("ambiguous"),
    )

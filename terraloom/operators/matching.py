"""Matching text against lists of known names and codes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    format_string,
    length,
    regexp_extract_all,
    substring,
    transform,
)

from terraloom.functions.text import match_key
from terraloom.operators.dedupe import first_per_key

_PREFIX_LENGTH = 6


def country_spellings(countries: DataFrame) -> DataFrame:
    """Return distinct (spelling, iso3, country_name) rows for country names and aliases, normalized by `match_key`."""
    names = concat(array("name"), coalesce("aliases", array()))
    spellings = array_distinct(transform(array_compact(names), match_key))
    return countries.select(
        explode(spellings).alias("spelling"), "iso3", col("name").alias("country_name")
    )


def build_spelling_lookup(countries: DataFrame) -> DataFrame:
    """Map each spelling to one country to prevent join fan-out. Ambiguous spellings resolve to the smallest `iso3`."""
    return first_per_key(country_spellings(countries), ["spelling"], ["iso3"])


def substring_join(
    texts: DataFrame, text_col: str, terms: DataFrame, term_col: str
) -> DataFrame:
    """Join `texts` to `terms` where `text_col` contains `term_col`, returning each matching pair of rows once.

    Each term's prefix is joined to the text's substrings of the same length, then the full term is checked.
    This makes it an equi-join, which avoids comparing every text with every term.
    """
    prefixed_terms = terms.withColumn("_anchor", substring(term_col, 1, _PREFIX_LENGTH))
    prefix_lengths = prefixed_terms.agg(collect_set(length("_anchor"))).scalar()
    # A lookahead extracts overlapping substrings in a single pass over the text.
    ngrams = regexp_extract_all(text_col, format_string("(?s)(?=(.{%d}))", "_length"))
    return (
        texts.withColumn("_length", explode(prefix_lengths))
        .withColumn("_anchor", explode(array_distinct(ngrams)))
        .join(prefixed_terms, "_anchor")
        .filter(col(text_col).contains(col(term_col)))
        .drop("_length", "_anchor")
    )

"""Lexicon-based entity sentiment analysis for climate pledges.

An opinion word applies only to terms in the same clause. A negator such as "isn't" or "reduces" flips the polarity
of all later opinion words in that clause, except in phrases like "not only".
"""

import html

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    array_remove,
    array_size,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    get,
    lit,
    lower,
    pandas_udf,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    trim,
    try_divide,
    zeroifnull,
)

from terraloom.functions.numbers import finite_or_null
from terraloom.jobs import job
from terraloom.operators.columns import with_columns_evaluated_once
from terraloom.operators.joins import skew_safe_join
from terraloom.plans.pledges.documents import english_pledges
from terraloom.plans.pledges.terms import read_document_terms
from terraloom.scratch import stage
from terraloom.sources.inputs import read_input

CLAUSE_KEY = ["document_id", "clause_no"]
_HIDDEN_HTML = r"(?is)<!--.*?-->|<(head|script|style)(?=[\s/>]).*?</\1\s*>"
_INLINE_TAG = r"(?i)</?(?:a|b|i|em|strong|span|sub|sup)(?=[\s/>])[^>]*+>"
_ANY_TAG = r"<[A-Za-z/!][^>]*+>"
_WORD = r"[\p{L}\p{Nd}]++(?:['-][\p{L}\p{Nd}]++)*+"
_PUNCTUATION = "[.,;:!?]"


def _split_on_spaces(text_col: str) -> Column:
    return array_remove(split(text_col, " "), "")


def split_into_clauses(documents: DataFrame) -> DataFrame:
    """Split documents into lowercase (document_id, clause_no, words) rows at punctuation, 'but' and non-inline tags."""
    unescape_udf = pandas_udf(
        lambda texts: texts.map(html.unescape, na_action="ignore"), "string"
    )
    cleaned_html = regexp_replace(
        regexp_replace("html", _HIDDEN_HTML, ""), _INLINE_TAG, ""
    )
    text = translate(
        lower(unescape_udf(regexp_replace(cleaned_html, _ANY_TAG, "."))), "’", "'"
    )
    tokenised_text = array_join(
        regexp_extract_all(text, lit(f"{_WORD}|{_PUNCTUATION}"), 0), " "
    )
    clauses = posexplode_outer(
        split(tokenised_text, rf"{_PUNCTUATION}|(?<!\S)but(?!\S)")
    ).alias("clause_no", "text")
    return with_columns_evaluated_once(
        documents.select("document_id", clauses), words=_split_on_spaces("text")
    ).drop("text")


def extract_clause_opinions(clauses: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Collect `opinions` (`position` and negation-adjusted `polarity`) for each clause that has an opinion word."""
    tokens = clauses.select(
        *CLAUSE_KEY, "words", posexplode("words").alias("position", "word")
    )
    tokens = tokens.withColumn(
        "before_only", get("words", col("position") + 1).eqNullSafe("only")
    ).drop("words")
    preceding_window = (
        Window.partitionBy(*CLAUSE_KEY)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_negations = count_if(col("reverses") & ~col("before_only")).over(preceding_window)
    return (
        skew_safe_join(tokens, lexicon, ["word"])
        .withColumn(
            "polarity", finite_or_null("polarity") * (1 - 2 * (n_negations % 2))
        )
        .where(col("polarity") != 0)
        .groupBy(*CLAUSE_KEY)
        .agg(collect_list(struct("position", "polarity")).alias("opinions"))
    )


def find_term_occurrences(clauses: DataFrame, terms: DataFrame) -> DataFrame:
    """Match each document's terms to its clauses, listing the matched word positions per clause and term in `taken`."""
    phrases = terms.withColumn("phrase", _split_on_spaces("term"))
    phrase_lengths = phrases.select(
        "document_id", size("phrase").alias("length")
    ).distinct()
    ngrams = transform("words", lambda _, i: F.slice("words", i + 1, col("length")))
    start, length = col("start"), col("length")
    return (
        clauses.join(phrase_lengths, "document_id")
        .select(*CLAUSE_KEY, length, posexplode(ngrams).alias("start", "phrase"))
        .where(size("phrase") == length)
        .join(phrases, ["document_id", "phrase"])
        .groupBy(*CLAUSE_KEY, "term")
        .agg(flatten(collect_list(sequence(start, start + length - 1))).alias("taken"))
    )


@job
def entity_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sentiment towards each term in each English pledge using the `opinion_words` lexicon.

    `n_clauses` counts the clauses that mention the term, and `n_opinions` counts their opinion words outside the
    term itself. `score` is the mean polarity of those words, from -1 to 1, or null if there are none.
    """
    terms = (
        read_document_terms(spark, data_dir)
        .select("document_id", "term")
        .where(trim("term") != "")
    )
    terms = stage(terms)
    clauses = stage(split_into_clauses(english_pledges(spark, data_dir)))
    opinions = extract_clause_opinions(
        clauses, read_input(spark, data_dir, "opinion_words")
    )
    context_opinions = F.filter(
        "opinions", lambda opinion: ~array_contains("taken", opinion.position)
    )
    term_polarities = with_columns_evaluated_once(
        find_term_occurrences(clauses, terms).join(opinions, CLAUSE_KEY, "left"),
        polarities=context_opinions.polarity,
    )
    total_polarity = F.sum(
        aggregate("polarities", lit(0.0), lambda acc, polarity: acc + polarity)
    )
    n_opinions = zeroifnull(F.sum(array_size("polarities")))
    return (
        terms.unionByName(term_polarities, allowMissingColumns=True)
        .groupBy("document_id", "term")
        .agg(
            count("clause_no").alias("n_clauses"),
            n_opinions.alias("n_opinions"),
            try_divide(total_polarity, n_opinions).alias("score"),
        )
    )

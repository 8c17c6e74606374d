"""Compute pledge term frequencies by document, country and country group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    create_map,
    desc,
    inline,
    lower,
    map_from_entries,
    posexplode,
    size,
    sort_array,
    struct,
)

from terraloom.functions.numbers import is_finite
from terraloom.functions.text import plain_words
from terraloom.jobs import job
from terraloom.operators.columns import (
    with_columns_evaluated_once,
    ensure_min_parallelism,
)
from terraloom.operators.ranking import add_row_numbers, top_rows
from terraloom.operators.reshape import to_long
from terraloom.plans.pledges.documents import english_pledges
from terraloom.scratch import stage
from terraloom.sources.inputs import read_code_list, read_input
from terraloom.sources.outputs import Outputs

DOCUMENT_TERMS = "document_terms"
GROUPINGS = ("region_group", "income_group")
TERMS_PER_PART = 50_000


def _remove_stop_words(df: DataFrame, stop_words: DataFrame) -> DataFrame:
    return df.join(stop_words.select(col("code").alias("term")), "term", "left_anti")


def document_terms(documents: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return (document_id, country, term, n_mentions) for salient entities whose names have only letters and spaces."""
    mentions = (
        documents.select("document_id", "country", inline("entities"))
        .filter(
            (col("salience") > 0)
            & is_finite("salience")
            & col("name").rlike(r"^[A-Za-z ]+\z")
        )
        .withColumn("term", lower("name"))
    )
    filtered_mentions = _remove_stop_words(mentions, stop_words)
    return filtered_mentions.groupBy("document_id", "country", "term").agg(
        count("*").alias("n_mentions")
    )


def read_document_terms(
    spark: SparkSession, data_dir: str, terms_dir: str | None = None
) -> DataFrame:
    """Read the `document_terms` saved by `country_term_counts` if `terms_dir` is set, otherwise compute them."""
    if terms_dir:
        return Outputs(spark, terms_dir).table(DOCUMENT_TERMS).read()
    return document_terms(
        english_pledges(spark, data_dir), read_code_list(spark, data_dir, "stop_word")
    )


def country_terms(terms: DataFrame) -> DataFrame:
    return terms.groupBy("country", "term").agg(
        F.sum("n_mentions").alias("frequency"), count("*").alias("n_documents")
    )


@job
def country_term_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save term frequencies per country and export the vocabulary.

    Pass this job's output directory to the graph jobs as `terms_dir` to reuse the results.
    """
    outputs = Outputs(spark, out_dir)
    terms = outputs.save(DOCUMENT_TERMS, read_document_terms(spark, data_dir))
    counts = outputs.save("country_terms", country_terms(terms))
    outputs.export_csv("vocabulary", counts.select("term").distinct().orderBy("term"))
    return counts


@job
def term_corpus_ranking(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank all terms by document frequency and export the ranking as JSON."""
    term_stats = (
        country_terms(read_document_terms(spark, data_dir))
        .groupBy("term")
        .agg(
            F.sum("frequency").alias("n_mentions"),
            F.sum("n_documents").alias("n_documents"),
            count("*").alias("n_countries"),
        )
    )
    ranked = add_row_numbers(term_stats, [desc("n_documents"), "term"], "term_rank")
    Outputs(spark, out_dir).export_json("term_ranking", ranked.orderBy("term_rank"))
    return ranked


def nest_by_group(totals: DataFrame, terms_per_part: int = TERMS_PER_PART) -> DataFrame:
    """Nest totals as {kind: {group: {term: count}}} in `mentions`, chunking each group into `part` 1 to `n_parts`."""
    group_key = ["group_kind", "group_name"]
    mentions = map_from_entries(sort_array(collect_list(struct("term", "n_mentions"))))
    return (
        add_row_numbers(totals, ["term"], "place", per=group_key)
        .groupBy(*group_key, ceil(col("place") / terms_per_part).alias("part"))
        .agg(
            create_map("group_kind", create_map("group_name", mentions)).alias(
                "mentions"
            )
        )
        .join(
            totals.groupBy(*group_key).agg(
                ceil(count("*") / terms_per_part).alias("n_parts")
            ),
            group_key,
        )
        .select("part", "n_parts", "mentions")
    )


@job
def terms_by_country_group(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sum each term's mentions per region and per income group, and export the totals as nested JSON."""
    countries = read_input(spark, data_dir, "countries").withColumnRenamed(
        "iso3", "country"
    )
    memberships = to_long(
        countries,
        ["country"],
        "group_kind",
        "group_name",
        {kind: kind for kind in GROUPINGS},
    )
    totals = stage(
        read_document_terms(spark, data_dir)
        .join(memberships, "country")
        .groupBy("group_kind", "group_name", "term")
        .agg(F.sum("n_mentions").alias("n_mentions"))
    )
    Outputs(spark, out_dir).export_json("terms_by_group", nest_by_group(totals))
    return totals


@job
def keyword_mentions(
    spark: SparkSession,
    data_dir: str,
    *,
    keywords: Sequence[str] = ("agriculture", "landscape", "restoration", "trees"),
    limit: int = 20,
    terms_dir: str | None = None,
) -> DataFrame:
    """Return the top countries by mention count for each keyword."""
    terms = read_document_terms(spark, data_dir, terms_dir).filter(
        col("term").isin(*keywords)
    )
    top_countries = top_rows(
        country_terms(terms),
        [desc("frequency"), "country"],
        limit,
        "country_rank",
        per=["term"],
    )
    return top_countries.select(
        col("term").alias("keyword"), "country_rank", "country", "frequency"
    )


@job
def country_top_terms(
    spark: SparkSession, data_dir: str, *, limit: int = 20, terms_dir: str | None = None
) -> DataFrame:
    """Return the most frequent terms for each country."""
    counts = country_terms(read_document_terms(spark, data_dir, terms_dir))
    top_terms = top_rows(
        counts, [desc("frequency"), "term"], limit, "term_rank", per=["country"]
    )
    return top_terms.select("country", "term_rank", "term", "frequency")


@job
def plain_text_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count terms per source in English documents without entity annotations, treating each plain word as a term."""
    documents = read_input(spark, data_dir, "documents").filter(
        (col("lang") == "en") & col("source").isNotNull()
    )
    # Append each document's distinct terms to its tokens so one aggregation computes term and document frequency.
    exploded_terms = posexplode(concat("terms", array_distinct("terms"))).alias(
        "position", "term"
    )
    tokens = (
        with_columns_evaluated_once(
            ensure_min_parallelism(documents), terms=plain_words("text")
        )
        .withColumn("n_words", size("terms"))
        .select("source", "n_words", exploded_terms)
    )
    is_mention = col("position") < col("n_words")
    counts = tokens.groupBy("source", "term").agg(
        count_if(is_mention).alias("n_mentions"),
        count_if(~is_mention).alias("n_documents"),
    )
    return _remove_stop_words(
        counts, read_code_list(spark, data_dir, "stop_word")
    ).select(*counts.columns)

"""Preprocess raw documents into training token ids: language filtering, deduplication, source mixing and encoding.

Each stage reads the previous stage's output. All but the last preserve their input columns, including any extra
ones. Every stage accepts empty tables and processes very long texts without truncation; other edge cases are
documented per stage.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from terraloom.llm.batches import carried
from terraloom.llm.bpe import encode_texts
from terraloom.llm.language_id import fit_language_network, filter_by_language
from terraloom.llm.mixing import mix_sources
from terraloom.llm.queries import TRAINING_MIX, load_tokenizer, read_table
from terraloom.llm.simhash import drop_near_duplicates
from terraloom.llm.substrings import deduplicate_substrings
from terraloom.scratch import scratch_folder, scratch_scope

log = logging.getLogger("terraloom")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters (including null and empty texts) or no identifiable language.

    Duplicate rows are kept or dropped together, and a tie between two languages does not drop a document. If there
    are no `lang` labels to train on, all documents are kept and a warning is logged.
    """
    network = fit_language_network(docs)
    if not network.languages:
        log.warning(
            "No document has a language label, so none is dropped for its language."
        )
        return docs
    return filter_by_language(docs, network)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one copy of the first document in each near-duplicate group. Null and empty texts form one group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in earlier documents, and drop documents whose words are all removed.

    Null and empty texts are unchanged. Rows sharing an id, even identical ones, are not deduplicated against each other.
    """
    deduped_df = deduplicate_substrings(
        docs.select("doc_id", "text", carried(docs.columns, ["text"]).alias("given"))
    )
    unchanged = col("n_removed") == 0
    updates = {
        "text": col("text"),
        "n_chars": when(unchanged, col("given.n_chars")).otherwise(length("text")),
    }
    columns = (
        updates.get(name, col("given")[name]).alias(name) for name in docs.columns
    )
    return deduped_df.filter(unchanged | (col("n_removed") < col("n_words"))).select(
        *columns
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights. Null is treated as its own source.

    Null and empty texts count as zero words. Ties go to the smaller id, and duplicate rows are sampled while the
    budget allows.
    """
    return mix_sources(docs, TRAINING_MIX)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return (doc_id, n_tokens, ids) for every row, including duplicates. A null text has no tokens."""
    return encode_texts(docs, load_tokenizer(spark))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        path = f"{scratch_folder(spark)}/{name}"
        with scratch_scope():
            apply_stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Queries that run each operator with its production settings on the full tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, lpad, sha2, when

from terraloom.llm.bpe import ByteBpe, encode_texts
from terraloom.llm.chat_format import format_conversations
from terraloom.llm.language_id import fit_language_network, identify_languages
from terraloom.llm.language_model import score_texts
from terraloom.llm.lexical_search import index_documents, search
from terraloom.llm.mixing import MixConfig, plan_mix
from terraloom.llm.permutation_index import build_index, find_nearest_neighbours
from terraloom.llm.prefix_trie import build_trie, with_terminal_digests
from terraloom.llm.quality import fit_quality_model, score_quality
from terraloom.llm.simhash import find_near_duplicate_groups
from terraloom.llm.substrings import deduplicate_substrings
from terraloom.llm.url_filter import Rule, classify_urls, build_site_rules
from terraloom.llm.words import extract_words

QUALITY_THRESHOLD = 0.3
QUERY_STEP = 20
TRAINING_MIX = MixConfig(weights=(5, 2, 1), total=1.5, most_epochs=2)
TOKENIZER_FILE = "byte_bpe_50k.json"
SITE_RULES = build_site_rules(
    [
        ("allow", "com", "/"),
        ("block", "example.com", "/en/"),
        ("allow", "www.example.com", "/en/"),
        ("block", "net", "/es/"),
        ("block", "net", "/fr/"),
    ]
)
# Hostname substrings that block a page unless a site rule allows it.
SPAM_WORDS = ("adult-", "-bets", "casino", "-pills", "porn", "spam-")
SPAM_RULES = [Rule(word, f"*{word}**", "block") for word in SPAM_WORDS]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the one fold out of `n_folds` that is held out from training."""
    return (crc32(col("doc_id").cast("string")) % n_folds == 0).alias("held_out")


def load_tokenizer(spark: SparkSession, tokenizer_dir: str | None = None) -> ByteBpe:
    return ByteBpe.load(
        spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with context-tree and word-frequency models, both trained on 90% of the documents."""
    scores = score_texts(read_table(spark, data_dir, "documents"), ~held_out(10))
    return scores.select("doc_id", held_out(10), *scores.columns[1:])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out(5))
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return score_quality(docs, model).select(
        "doc_id", held_out(5), "score", predicted.alias("predicted")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's SimHash fingerprint and near-duplicate group id."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.filter(col("vec_id") % QUERY_STEP == 0)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the longest site `rule` matching its URL, falling back to a `spam_word` match."""
    verdicts = classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"),
        SITE_RULES + SPAM_RULES,
    )
    is_site_rule = col("rule").isin([rule.name for rule in SITE_RULES])
    site_rule = when(is_site_rule, col("rule"))
    spam_word = when(~is_site_rule, col("rule"))
    return verdicts.select(
        "page_id",
        "host",
        "path",
        site_rule.alias("rule"),
        "verdict",
        spam_word.alias("spam_word"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents, returning word counts and a digest of the remaining words."""
    deduped = deduplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = sha2(array_join(extract_words("text"), " "), 256)
    return deduped.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX)
    n_sampled_words = col("copies") * col("size")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words.alias("taken"),
        "source",
        "copies",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and the decoded text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = encode_texts(docs, load_tokenizer(spark, tokenizer_dir), round_trip=True)
    digests = (sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return encoded.select("doc_id", "n_tokens", *digests)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on 80% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_network(docs.filter(~held_out(5)))
    )
    return predictions.select("doc_id", held_out(5), "lang_pred", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents for each benchmark item, ranked by BM25."""
    items = read_table(spark, data_dir, "benchmark").select(
        col("item_id").alias("query_id"), "text"
    )
    matches = search(index_documents(read_table(spark, data_dir, "documents")), items)
    return matches.withColumnRenamed("query_id", "item_id")


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every distinct conversation prefix with the number of words that prefix sharing would save."""
    return with_terminal_digests(
        build_trie(read_table(spark, data_dir, "conversations"))
    ).drop("node")


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation as one training text, with the assistant spans to train on."""
    return format_conversations(read_table(spark, data_dir, "conversations"))

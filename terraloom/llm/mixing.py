"""Mix sources to target weights using Efraimidis-Spirakis (2006) weighted sampling, in plain Spark SQL.

Each source gets a word budget and is first repeated in full as many times as fits (its epochs). The remainder is
sampled without replacement: each document gets an exponential key divided by its quality, and documents are
selected in key order while their cumulative word count stays within the remaining budget.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    nanvl,
    shiftrightunsigned,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from terraloom.llm.batches import carried
from terraloom.llm.shuffles import salted_join, with_prefix_sums
from terraloom.llm.words import extract_words
from terraloom.operators.ranking import add_row_numbers
from terraloom.scratch import stage

_SAMPLING_ORDER = ("key", "doc_id", "size")


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `total` times the corpus word count, with each source capped at `most_epochs` epochs.

    `weights` are assigned to sources in code point order, nulls last, and cycle if there are more sources than
    weights. `quality` is a column of positive sampling weights: higher values make a document more likely to be
    sampled. It defaults to lexical diversity, which is low for repetitive text.
    """

    weights: Sequence[float]
    total: float = 1.0
    most_epochs: int = 2
    quality: Column | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.weights or min(self.weights) <= 0:
            raise ValueError("A mix needs positive weights.")


def _with_sampling_keys(
    docs: DataFrame, config: MixConfig, *extra_cols: Column
) -> DataFrame:
    """Compute each document's word count `size` and sampling `key`, which depends only on the row and the seed."""
    custom_quality = lit(None) if config.quality is None else config.quality
    row_hash = xxhash64("doc_id", "text", lit(config.seed)).alias("lot")
    tokenized = docs.select(
        "doc_id",
        "source",
        extract_words("text").alias("words"),
        custom_quality.alias("quality"),
        row_hash,
        *extra_cols
    )
    size = F.size("words").cast("bigint")
    lexical_diversity = log(F.size(array_distinct("words")) + 2) / log(size + 2)
    quality = (
        lexical_diversity
        if config.quality is None
        else nanvl(col("quality").cast("double"), lit(0.0))
    )
    uniform = (shiftrightunsigned("lot", 12) + 0.5) / 2.0**52
    key = coalesce(
        try_divide(-log(uniform), greatest(quality, lit(0.0))), lit(float("inf"))
    )
    return tokenized.withColumns({"size": size, "key": key}).drop(
        "words", "quality", "lot"
    )


def _with_tiebreaker(df: DataFrame) -> DataFrame:
    """Stage the rows with a unique id, `turn`, so that even identical rows can be ordered and split across tasks."""
    return stage(df.withColumn("turn", monotonically_increasing_id()))


def compute_source_targets(source_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Add a `target` word count to (source, source_size) rows, redistributing the excess from capped sources.

    All uncapped sources get the same number of words per unit of weight. Sources reach their caps in order of
    cap / weight, so that rate is the maximum of the rates obtained by capping each prefix of this order.
    """
    numbered = add_row_numbers(source_sizes, [asc_nulls_last("source")], "place")
    weight_array = lit([float(weight) for weight in config.weights])
    weight = col("weight")
    cap = col("source_size") * config.most_epochs
    weighted = stage(
        numbered.withColumn(
            "weight",
            get(weight_array, ((col("place") - 1) % len(config.weights)).cast("int")),
        )
    )
    n_words, total_weight = (
        weighted.agg(F.sum("source_size"), F.sum(weight)).fillna(0).first()
    )
    cumulative = with_prefix_sums(
        weighted, [cap / weight, "place"], {"cap_before": cap, "weight_before": weight}
    )
    words_per_weight = try_divide(
        config.total * n_words - col("cap_before"), total_weight - col("weight_before")
    )
    (max_words_per_weight,) = cumulative.agg(F.max(words_per_weight)).first()
    return weighted.select(
        "source",
        "source_size",
        least(cap, weight * lit(max_words_per_weight)).alias("target"),
    )


def _sample_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's size and key, its source's size, target and full `epochs`, and a partial-epoch `drawn` flag."""
    keyed = _with_tiebreaker(_with_sampling_keys(docs, config))
    source_sizes = stage(
        keyed.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    epochs = zeroifnull(floor(try_divide("target", "source_size")))
    budgets = compute_source_targets(source_sizes, config).withColumn("epochs", epochs)
    cumulative = with_prefix_sums(
        keyed, [*_SAMPLING_ORDER, "turn"], {"words_before": col("size")}, per=["source"]
    )
    # Include the document that crosses the budget only if it brings the total closer to the target.
    remaining_budget = col("target") - col("epochs") * col("source_size")
    is_sampled = col("words_before") + col("size") / 2 < remaining_budget
    return salted_join(stage(cumulative), budgets, "source", "turn").withColumn(
        "drawn", is_sampled
    )


def _compute_cutoffs(sampling_plan: DataFrame) -> DataFrame:
    """Return each source's `epochs`, `last` sampled sort key (if any), and sampled and unsampled counts at that key."""
    key_counts = sampling_plan.groupBy("source", "epochs", *_SAMPLING_ORDER).agg(
        count_if("drawn").alias("n_drawn"), count_if(~col("drawn")).alias("n_left")
    )
    cutoff = when(
        col("n_drawn") > 0,
        struct(struct(*_SAMPLING_ORDER).alias("last"), "n_drawn", "n_left"),
    )
    return (
        key_counts.groupBy("source", "epochs")
        .agg(F.max(cutoff).alias("cutoff"))
        .select("source", "epochs", "cutoff.*")
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the number of copies of each row in the mix, as (doc_id, source, size, source_size, target, copies).

    Each source's sampled word count is within half a document of its target. Null and empty texts have size 0, and
    sources with no words get no copies. Documents with null, NaN or non-positive quality are sampled last; ties are
    broken by ascending doc_id, and duplicate rows are sampled as far as the budget allows. The result is
    deterministic and independent of partitioning. Texts are counted and sampled whole, regardless of length. Other
    columns are ignored, and empty input gives an empty plan.
    """
    copies = col("epochs") + col("drawn").cast("int")
    return _sample_documents(docs, config).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row of `docs` as many times as `plan_mix` specifies, preserving all columns.

    Rows only need their source's cutoff, so texts are not shuffled unless there are very many sources.
    If a cutoff falls among tied rows, only those rows are ranked, by a hash of all their columns.
    """
    cutoffs = stage(_compute_cutoffs(_sample_documents(docs, config)))
    joined = salted_join(
        _with_sampling_keys(docs, config, carried(docs.columns)),
        cutoffs,
        "source",
        "doc_id",
    )
    sort_key = struct(*_SAMPLING_ORDER)
    cutoff_key = col("last")
    has_cutoff_tie = col("n_left") > 0
    extra_copies = (
        when(has_cutoff_tie, sort_key < cutoff_key)
        .otherwise(sort_key <= cutoff_key)
        .cast("int")
    )
    mixed = joined.select(
        inline(
            array_repeat(
                "carried", (col("epochs") + zeroifnull(extra_copies)).cast("int")
            )
        )
    )
    if cutoffs.filter(has_cutoff_tie).isEmpty():
        return mixed
    tied = _with_tiebreaker(
        joined.filter(has_cutoff_tie & (sort_key == cutoff_key)).withColumn(
            "lot", xxhash64(to_json("carried"))
        )
    )
    ranked_ties = add_row_numbers(tied, ["lot", "turn"], "number", per=["source"])
    return mixed.union(
        ranked_ties.filter(col("number") <= col("n_drawn")).select("carried.*")
    )

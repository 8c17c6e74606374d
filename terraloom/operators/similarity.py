"""Set similarity joins using prefix filtering (Chaudhuri, Ganti and Kaushik, 2006; Xiao et al., 2008 and 2009).

Similarity is the size of the intersection divided by the size of the larger set. Tokens are sorted in a global
order of ascending frequency. `rest` counts the tokens from a given position to the end of a set, so its value at
the first shared token is an upper bound on the overlap. Candidate pairs are therefore generated only from tokens
in both prefixes. The most frequent tokens, which would generate nearly all pairs, sort last and are pruned first.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    pmod,
    sequence,
    size,
    xxhash64,
)

from terraloom.operators.joins import skew_safe_join
from terraloom.operators.pairs import pairs_within_groups
from terraloom.operators.ranking import add_row_numbers
from terraloom.scratch import stage

PAGE_TOKENS = 4096
_PAIR_COLUMNS = ["id_a", "id_b", "n_a", "n_b"]
_INITIAL_THRESHOLD = 0.6
# Log-scale padding for the size bands, so rounding errors can't separate two sets of similar size.
_SLACK = 0.001


@dataclass(frozen=True)
class SetIndex:
    """Staged `postings` (token, id, n, rest) and `pages` (id, page, tokens) of up to about `page_tokens` tokens."""

    postings: DataFrame
    pages: DataFrame
    page_tokens: int


def _n_pages(size_col: str, page_tokens: int) -> Column:
    """Return a power-of-two page count, so each page of a large set maps to one page of any smaller set."""
    return F.pow(
        lit(2), ceil(log2(greatest(col(size_col) / page_tokens, lit(1))))
    ).cast("bigint")


def index_sets(members_df: DataFrame, page_tokens: int = PAGE_TOKENS) -> SetIndex:
    """Build an index from materialized, distinct (id, token, n) rows, where `n` is the set size."""
    counted_df = skew_safe_join(
        members_df, stage(members_df.groupBy("token").count()), ["token"]
    )
    ranked_df = add_row_numbers(counted_df, ["count", "token"], "place", per=["id"])
    shared_df = ranked_df.filter(col("count") > 1)
    postings_df = stage(
        shared_df.select(
            "token", "id", "n", (col("n") - col("place") + 1).alias("rest")
        )
    )
    page = pmod(xxhash64("token"), _n_pages("n", page_tokens)).alias("page")
    pages_df = stage(
        postings_df.groupBy("id", page).agg(collect_list("token").alias("tokens"))
    )
    return SetIndex(postings_df, pages_df, page_tokens)


def join_on_prefix_tokens(index: SetIndex, threshold: float) -> DataFrame:
    """Self-join the postings of similarly sized sets on shared prefix tokens, returning structs `a` and `b`.

    Set sizes are bucketed into bands whose bounds differ by a factor of the threshold. A pair is joined in the
    larger set's band. The smaller set is replicated to that band only if its `rest` could meet the threshold there.
    """
    prefixes_df = index.postings.filter(col("rest") / col("n") >= threshold)
    band_width = 2 * _SLACK - math.log(threshold)
    own_band = floor(log("n") / band_width)
    max_band = floor((log(col("rest") / threshold) + _SLACK) / band_width)
    banded_df = prefixes_df.withColumn("own_band", own_band).withColumn(
        "band", explode(sequence(own_band, max_band))
    )
    return pairs_within_groups(banded_df, ["token", "band"], "id").filter(
        greatest("a.own_band", "b.own_band") == col("band")
    )


def _generate_candidates(index: SetIndex, threshold: float) -> DataFrame:
    """Return pairs whose similarity upper `bound`, taken at the first shared token, meets the threshold."""
    upper_bound = least("a.rest", "b.rest") / greatest("a.n", "b.n")
    pair_cols = (
        col(f"{side}.{name}").alias(f"{name}_{side}")
        for name in ("id", "n")
        for side in "ab"
    )
    return (
        join_on_prefix_tokens(index, threshold)
        .filter(upper_bound >= threshold)
        .groupBy(*pair_cols)
        .agg(F.max(upper_bound).alias("bound"))
    )


def _verify_candidates(index: SetIndex, candidates_df: DataFrame) -> DataFrame:
    """Compute each pair's exact overlap and similarity, page by page so that no task loads an entire large set."""
    n_pages = {side: _n_pages(f"n_{side}", index.page_tokens) for side in "ab"}
    paged_df = candidates_df.select(
        *_PAIR_COLUMNS,
        explode(sequence(lit(0), greatest(*n_pages.values()) - 1)).alias("page"),
    )
    for side in "ab":
        join_keys = [f"id_{side}", f"page_{side}"]
        side_page = col("page") % n_pages[side]
        paged_df = skew_safe_join(
            paged_df.withColumn(join_keys[1], side_page),
            index.pages.toDF(*join_keys, f"tokens_{side}"),
            join_keys,
        )
    overlap_df = paged_df.groupBy(*_PAIR_COLUMNS).agg(
        F.sum(size(array_intersect("tokens_a", "tokens_b"))).alias("n_both")
    )
    return overlap_df.select(
        "id_a",
        "id_b",
        "n_both",
        (col("n_both") / greatest("n_a", "n_b")).alias("similarity"),
    )


def similar_pairs(index: SetIndex, threshold: float) -> DataFrame:
    """Return (id_a, id_b, n_both, similarity) for all pairs id_a < id_b strictly above a positive `threshold`."""
    return _verify_candidates(
        index, _generate_candidates(index, math.nextafter(threshold, 1))
    ).filter(col("similarity") > threshold)


def most_similar_pairs(index: SetIndex, k: int) -> DataFrame:
    """Return the top `k` pairs of overlapping, non-identical sets, including ties, in the `similar_pairs` schema.

    Each iteration lowers the threshold to extend the prefixes and verifies only new candidates. Verified pairs
    below the current threshold count too: the kth highest similarity so far is a non-decreasing lower bound on
    the threshold. The search stops when the threshold reaches that bound.
    """
    (max_set_size,) = index.postings.agg(F.max("n")).first()
    result_df = None
    lower_bound = 0.0
    prev_threshold = math.inf
    threshold = _INITIAL_THRESHOLD
    while True:
        new_pairs_df = _verify_candidates(
            index,
            _generate_candidates(index, threshold).filter(
                col("bound") < prev_threshold
            ),
        )
        verified_df = (
            new_pairs_df if result_df is None else result_df.union(new_pairs_df)
        )
        result_df = stage(
            verified_df.filter(
                (col("similarity") >= lower_bound) & (col("similarity") < 1)
            )
        )
        n_top, min_similarity = (
            result_df.orderBy(desc("similarity"))
            .limit(k)
            .agg(count("*"), F.min("similarity"))
            .first()
        )
        lower_bound = (min_similarity or 1.0) if n_top == k else 1 / (max_set_size or 1)
        if lower_bound >= threshold:
            return result_df.filter(col("similarity") >= lower_bound)
        prev_threshold = threshold
        threshold = max(lower_bound, threshold / 2)

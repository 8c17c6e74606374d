import itertools
import math
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col

from terraloom.llm.mixing import MixConfig, mix_sources, plan_mix
from terraloom.llm.queries import TRAINING_MIX, source_mix
from tests.building import make_df
from tests.llm.corpora import (
    LONG_TEXT,
    by_id,
    random_text,
    split,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes):
    """Allocate the budget by weight, repeatedly capping sources over their limit and redistributing the excess."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            itertools.cycle([5, 2, 1]),
        )
    )
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            source: 2 * sizes[source]
            for source, weight in uncapped.items()
            if weight * scale > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= newly_capped


def reference_sampling_key(doc_id, text):
    row_hash, words = 42, split(text)
    for part in (doc_id.to_bytes(8, "little", signed=True), text.encode(), bytes(4)):
        row_hash = xxhash.xxh64_intdigest(part, row_hash)
    return (
        -math.log(((row_hash >> 12) + 0.5) / 2**52)
        * math.log(len(words) + 2)
        / math.log(len(set(words)) + 2)
    )


def test_sampled_documents_match_reference_implementation(spark):
    rows = [
        (n - 5, random_text(n, n % 37, 5 + n % 50), ("a", "b", None, "a")[n % 4])
        for n in range(300)
    ]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split(text))
    budgets = {
        source: list(divmod(target, sizes[source]))
        for source, target in reference_targets(sizes).items()
    }
    copies = {}
    for doc_id, text, source in sorted(
        rows, key=lambda row: reference_sampling_key(*row[:2])
    ):
        epochs, remaining = budgets[source]
        copies[doc_id] = epochs + (len(split(text)) / 2 < remaining)
        budgets[source][1] -= len(split(text))
    assert {
        row["doc_id"]: row["copies"]
        for row in by_id(plan_mix(make_df(spark, rows, SCHEMA), TRAINING_MIX))
    } == copies


def test_sample_data_meets_source_targets(spark, sample_dir, sample_docs):
    actual = by_id(source_mix(spark, sample_dir))
    sizes = Counter()
    for row, doc in zip(actual, by_id(sample_docs), strict=True):
        assert row["size"] == len(split(doc["text"]))
        sizes[doc["source"]] += row["size"]
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in actual if row["source"] == source]
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
        epochs = target / sizes[source]
        assert {row["copies"] for row in source_rows} <= {
            math.floor(epochs),
            math.ceil(epochs),
        }


def test_samples_documents_in_proportion_to_quality(spark):
    weights = [1.0, 4.0, 0.0, -1.0, math.nan, None]
    docs = make_df(
        spark,
        [(n, "word", "one", weights[n % 6]) for n in range(30_000)],
        f"{SCHEMA}, weight double",
    )
    plan = plan_mix(docs, MixConfig([1], total=0.02, quality=col("weight")))
    sampled = Counter(row.doc_id % 6 for row in plan.filter("copies = 1").collect())
    assert (
        sampled.total() == 600
        and set(sampled) == {0, 1}
        and 3 < sampled[1] / sampled[0] < 5
    )


def test_edge_case_mix_matches_plan_regardless_of_partitioning(spark):
    rows = [
        (n, random_text(n, 10 + n), ["é", "Z", "a", None][n % 4]) for n in range(40)
    ]
    rows += [
        (40, None, "a"),
        (41, "", "void"),
        (42, LONG_TEXT, "big"),
        rows[1],
        (None, "no id", "Z"),
    ]
    rows += [(n, random_text(n, 900), "big") for n in range(50, 400)]
    docs = with_conflicting_columns(make_df(spark, rows, SCHEMA))
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split(text))
    plan = by_id(plan_mix(docs, TRAINING_MIX))
    assert {row["source"]: row["target"] for row in plan} == pytest.approx(
        reference_targets(sizes)
    )
    expected = [
        doc
        for doc, row in zip(by_id(docs), plan, strict=True)
        for _ in range(row["copies"])
    ]
    assert by_id(mix_sources(docs.repartition(5), TRAINING_MIX)) == expected


@pytest.mark.parametrize("doc_id", [7, None])
def test_budget_cutoff_can_split_group_of_duplicate_rows(spark, doc_id):
    rows = [
        (doc_id, "the same words", source, n % 3)
        for n in range(400)
        for source in ("web", None)
    ]
    docs = with_conflicting_columns(make_df(spark, rows, f"{SCHEMA}, turn int"))
    config = MixConfig([1], total=1.25)
    copies = Counter(
        (row.source, row.copies) for row in plan_mix(docs, config).collect()
    )
    assert copies == {("web", 1): 300, ("web", 2): 100, (None, 1): 300, (None, 2): 100}
    mixed, repartitioned = (
        Counter(mix_sources(docs.repartition(n), config).collect()) for n in (2, 5)
    )
    assert (
        Counter(row.source for row in mixed.elements()) == {"web": 500, None: 500}
        and mixed == repartitioned
    )


def test_samples_rows_with_duplicate_ids_independently(spark):
    docs = make_df(
        spark,
        [(1, f"w{n}", "one", 1.0 + 3 * (n % 2)) for n in range(10_000)],
        f"{SCHEMA}, weight double",
    )
    sampled = Counter(
        row.weight
        for row in mix_sources(
            docs, MixConfig([1], total=0.06, quality=col("weight"))
        ).collect()
    )
    assert sampled.total() == 600 and 3 * sampled[1.0] < sampled[4.0] < 5 * sampled[1.0]


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_df(spark, [], SCHEMA), TRAINING_MIX).count() == 0


def test_weights_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        MixConfig([1, 0])

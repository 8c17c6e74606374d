import numpy as np
import pytest
from pyspark.sql.functions import lower

import corpus_pipeline
from terraloom.llm.bpe import decode_ids
from terraloom.llm.queries import load_tokenizer
from terraloom.scratch import stage
from tests.building import make_df
from tests.llm.corpora import (
    LONG_TEXT,
    by_id,
    random_text,
    split,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def results_by_stage(spark, docs):
    results = []
    for _, apply_stage in corpus_pipeline.STAGES:
        results.append(docs := stage(apply_stage(spark, docs, "unused")))
    return results


def test_each_stage_processes_previous_stage_output(spark):
    original = random_text(1, 900)
    passage = random_text(2, 60)
    texts = [
        original,
        original + " more",
        f"{random_text(3, 40)}\n{passage}",
        f"{passage} {random_text(4, 50)}",
        random_text(2, 20),
    ]
    texts += [None, "", "12 34", LONG_TEXT[:200_000]]
    rows = [(n, text, "en", "web", len(text or "")) for n, text in enumerate(texts)]
    rows += [
        (9, random_text(5, 30), None, None, None),
        rows[0],
        (None, random_text(6, 30), "en", "web", 1),
    ]
    docs = with_conflicting_columns(make_df(spark, rows, SCHEMA))
    *filtered, encoded = results_by_stage(spark, docs)
    assert all(result.dtypes == docs.dtypes for result in filtered)

    identified, deduplicated, trimmed, mixed = map(by_id, filtered)
    assert [row["doc_id"] for row in identified] == [0, 0, 1, 2, 3, 4, 8, 9, None]
    assert [row["doc_id"] for row in deduplicated] == [0, 2, 3, 4, 8, 9, None]
    trimmed_doc = deduplicated[2] | {
        "text": random_text(4, 50),
        "n_chars": len(random_text(4, 50)),
    }
    assert trimmed == [*deduplicated[:2], trimmed_doc, *deduplicated[4:]]
    assert (
        all(1 <= mixed.count(row) <= 2 for row in trimmed)
        and all(row in trimmed for row in mixed)
        and len(mixed) > len(trimmed)
    )
    decoded = by_id(decode_ids(encoded, load_tokenizer(spark)))
    assert decoded == [{"doc_id": row["doc_id"], "text": row["text"]} for row in mixed]


def test_warns_and_keeps_all_rows_without_language_labels(spark, caplog):
    docs = make_df(
        spark, [(n, random_text(n, 20), None, "web", 1) for n in range(3)], SCHEMA
    )
    assert corpus_pipeline.keep_known_languages(spark, docs, "unused").count() == 3
    assert "language label" in caplog.text


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_df(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_sample_data_retains_clean_documents_and_is_upsampled_by_50_percent(
    spark, sample_docs
):
    identified, deduplicated, trimmed, mixed, encoded = results_by_stage(
        spark, sample_docs
    )
    assert identified.count() >= 0.99 * sample_docs.count()
    assert (
        0.8 * identified.count()
        < deduplicated.count()
        == deduplicated.select(lower("text")).distinct().count()
    )
    words_before, words_after = (
        np.sum([len(split(row.text)) for row in docs.collect()])
        for docs in (trimmed, mixed)
    )
    assert (
        words_after == pytest.approx(1.5 * words_before, rel=0.02)
        and encoded.count() == mixed.count()
    )

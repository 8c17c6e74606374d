"""Tests for the pledge document, spreadsheet and catalog jobs."""

from datetime import datetime
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from terraloom.jobs import CheckFailed
from terraloom.plain_sql import plain_sql
from terraloom.plans.catalog.copy_editing import copy_edit_export, parse_layer_edits
from terraloom.plans.catalog.datasets import catalog_snapshot, unpublished_widget_purge
from terraloom.plans.pledges.sentiment import entity_sentiment_scores
from terraloom.plans.pledges.term_graph import (
    build_links,
    build_mst_candidate_links,
    postings,
    strongest_term_links,
    term_neighbourhoods,
    vocabulary,
)
from terraloom.plans.pledges.terms import nest_by_group, read_document_terms
from terraloom.plans.sheets.emissions_reports import emissions_sheet_countries
from terraloom.plans.sheets.georeference import check_row_counts
from terraloom.sources.outputs import Outputs
from tests.awkward_rows import SENTIMENT_LEXICON, assign_ids, make_pledge
from tests.building import Run, make_df, get_latest_write_dir, read_stored_rows
from tests.comparing import (
    as_tuples,
    assert_matches_sql,
    assert_same_rows,
    query_duckdb,
)
from tests.graphs import kruskal


def test_vocabulary_is_written_in_sorted_order(sample):
    counts = sample("country_term_counts")
    assert [row["term"] for row in counts.output("vocabulary_csv")] == sorted(
        set(counts.values("term"))
    )


def test_graph_jobs_can_reuse_stored_terms(spark, awkward, make_data):
    result = strongest_term_links(
        spark, make_data(), terms_dir=awkward("country_term_counts").out_dir
    )
    assert_matches_sql(result, "strongest_term_links", awkward.data_dir)


def test_group_totals_are_nested(awkward):
    mentions = [
        row["mentions"]
        for row in awkward("terms_by_country_group").output("terms_by_group_json")
    ]
    assert {"income_group": {"low": {"sun": 1, "trees": 1, "wind": 1}}} in mentions


def test_group_totals_include_part_numbers_for_any_group_size(spark):
    rows = [("kind", "large", term, 1) for term in "cab"] + [("kind", "small", "a", 2)]
    parts = nest_by_group(
        make_df(
            spark,
            rows,
            "group_kind string, group_name string, term string, n_mentions long",
        ),
        2,
    )
    assert sorted(map(tuple, parts.collect())) == [
        (1, 1, {"kind": {"small": {"a": 2}}}),
        (1, 2, {"kind": {"large": {"a": 1, "b": 1}}}),
        (2, 2, {"kind": {"large": {"c": 1}}}),
    ]


def test_cutoff_is_lowered_until_link_limit_is_reached(spark, make_data):
    texts = [["hub", name] for name in "abcdefghi"]
    data_dir = make_data(
        pledge_documents=assign_ids(
            [make_pledge("AAA-EN.html", text) for text in texts], "document_id"
        )
    )
    expected = [(1, "a", "hub", 1, 1 / 9), (2, "b", "hub", 1, 1 / 9)]
    assert_same_rows(strongest_term_links(spark, data_dir, limit=2), expected)


def query_link_strengths(data_dir: str) -> dict[tuple, float]:
    return {
        (a, b): strength
        for a, b, *_, strength in as_tuples(
            query_duckdb(plain_sql("term_links"), data_dir)
        )
    }


@pytest.mark.parametrize("cutoff", [0.2, 0.8])
def test_build_links_returns_all_links_above_cutoff(spark, sample, cutoff):
    terms = read_document_terms(spark, sample.data_dir)
    vocab = vocabulary(terms)
    links = build_links(postings(terms, vocab), vocab, cutoff).select(
        "term_a", "term_b"
    )
    assert_same_rows(
        links,
        [
            pair
            for pair, strength in query_link_strengths(sample.data_dir).items()
            if strength > cutoff
        ],
    )


@pytest.mark.parametrize("job", [strongest_term_links, term_neighbourhoods])
def test_graph_jobs_handle_many_terms_with_identical_postings(spark, make_data, job):
    names = ["".join(letters) for letters in combinations("abcdefghijklmn", 2)]
    texts = [names[::3] + names[1::3]] * 2 + [names[::3] + names[2::3]]
    data_dir = make_data(
        pledge_documents=assign_ids(
            [make_pledge("AAA-EN.html", text) for text in texts], "document_id"
        )
    )
    assert_matches_sql(job(spark, data_dir), job.__name__, data_dir)


def prune_links(strengths: dict, tree_edges: list[tuple]) -> list[tuple]:
    retained_pairs = set(tree_edges) | {
        pair for pair in strengths if strengths[pair] > 0.5
    }
    return [
        (*pair, strengths.get(pair, 0.0), pair in tree_edges) for pair in retained_pairs
    ]


def test_backbone_matches_kruskal(sample, awkward):
    for runs in (sample, awkward):
        strengths = query_link_strengths(runs.data_dir)
        forest, _ = kruskal(
            sorted(strengths, key=lambda pair: (-strengths[pair], pair))
        )
        assert_same_rows(
            runs("term_strong_backbone").result, prune_links(strengths, forest)
        )


def test_spanning_tree_matches_kruskal_on_all_pairs(sample, awkward):
    for runs in (sample, awkward):
        strengths = query_link_strengths(runs.data_dir)
        terms = sorted(
            set(
                query_duckdb(plain_sql("term_mentions"), runs.data_dir)[
                    "term"
                ].to_pylist()
            )
        )
        tree, _ = kruskal(
            sorted(
                combinations(terms, 2), key=lambda pair: (strengths.get(pair, 0), pair)
            )
        )
        assert_same_rows(
            runs("term_spanning_tree").result, prune_links(strengths, tree)
        )


def test_mst_candidates_are_a_small_subset_with_the_same_spanning_tree(spark, sample):
    def build_mst(weights: dict) -> list[tuple]:
        return kruskal(
            sorted(
                combinations(names, 2), key=lambda pair: (weights.get(pair, 0), pair)
            )
        )[0]

    terms = read_document_terms(spark, sample.data_dir)
    strengths = query_link_strengths(sample.data_dir)
    vocab = vocabulary(terms)
    names = sorted({term for pair in strengths for term in pair})
    candidates = {
        link[:2]: link[-1]
        for link in as_tuples(build_mst_candidate_links(postings(terms, vocab), vocab))
    }
    assert len(candidates) < len(strengths) / 3 and build_mst(candidates) == build_mst(
        strengths
    )


def test_sentiment_and_negation_are_scoped_to_their_clause(spark, make_data):
    # The sentences and the lexicon are synthetic test data.
    cases = [
        ("solar", "Solar reduces air and water pollution.", 1, 1, 1.0),
        ("coal", "Coal is not only harmful but costly.", 1, 1, -0.5),
        ("coal", "Coal isn\u2019t good. COAL isn&#39;t good", 2, 2, -1.0),
        ("oil", "Oil isn't what reduces pollution", 1, 1, -1.0),
        (
            "wind",
            "<head>wind</head><script>wind costly</script><!-- wind -->W<b>in</b>d is <em>good</em>",
            1,
            1,
            1.0,
        ),
        ("wind", "Good<br>wind, good", 1, 0, None),
        ("gas", "Gas is good and gas is good; gas is not good", 2, 3, 1 / 3),
        ("gas", "Gas's good, gas-fired is good", 0, 0, None),
        (" air  pollution", "Air pollution is costly pollution", 1, 2, -0.625),
        ("rain", None, 0, 0, None),
    ]
    documents = [
        {"document_id": i, **make_pledge("AAA-EN.html", [case[0], " "], case[1])}
        for i, case in enumerate(cases)
    ]
    scores = entity_sentiment_scores(
        spark, make_data(pledge_documents=documents, opinion_words=SENTIMENT_LEXICON)
    )
    assert_same_rows(
        scores, [(i, term, *metrics) for i, (term, _, *metrics) in enumerate(cases)]
    )


def test_calendar_blocks_are_detected_in_shifted_sheet(awkward):
    crops = awkward("crop_calendar_rows")
    assert crops.values("crop", "year_text") == [
        ("Irrigated crops", "2005"),
        ("Rice", "2005"),
    ]
    assert crops.values("months", crop="Rice") == [
        [0.0, 2.0, 2.0, None, 0.0] + [None] * 7
    ]
    (summary,) = awkward("crop_calendar_summaries").output("irrigation_summaries_csv")
    assert summary["narrative"] == 'Two\nlines, "quoted" '


def test_codes_match_exactly_and_names_match_after_normalization(awkward):
    run = awkward("georeference_tables")
    matches = dict(run.values("source_key", "iso3"))
    assert [
        matches[key] for key in ("aaa", "CÔTE D’OR ", "Cote d'Or", "Twin isles")
    ] == [None, "BBB", None, "AAA"]
    assert run.output("ambiguous_aliases_json") == [
        {"spelling": "twinisles", "iso3": ["AAA", "BBB"]}
    ]
    assert awkward("georeference_misses").values(
        "suggestions", source_key="Greater Aland World"
    ) == [["AAA", "CCC"]]


def test_duplicated_row_fails_row_count_check(spark):
    df = make_df(spark, [(1, "s")], "book_id bigint, sheet string")
    with pytest.raises(CheckFailed):
        check_row_counts(df, df.union(df))


def test_name_fixes_override_headings(spark, awkward, out_dir):
    assert awkward("emissions_sheet_countries").output("unknown_emitters_json") == [
        {"entity": "Atlantis"}
    ]
    fixed = Run.of(
        emissions_sheet_countries,
        spark,
        awkward.data_dir,
        out_dir,
        name_fixes={"Atlantis": "World"},
    )
    assert fixed.values("yr_2000", iso3="CCC") == [4.0]


def test_only_last_complete_edit_block_is_applied_to_layer(awkward):
    merged = awkward("copy_edit_merge")
    edited = merged.values("layer_id", "name", "description", edited=True)
    assert edited == [("l0", "New: name", "Kept"), ("l2", None, None)]
    assert sorted(row["layer_no"] for row in merged.output("unedited_layers_json")) == [
        1,
        2,
    ]


def test_copy_edit_export_round_trips_to_source_layers(spark, sample, awkward):
    layers_sql = """
        SELECT dataset_id, layer.id, trim(layer.name), trim(layer.description)
        FROM (SELECT dataset_id, unnest(layers) AS layer, generate_subscripts(layers, 1) AS n FROM catalog_datasets)
        WHERE layer.id IS NOT NULL QUALIFY n = max(n) OVER (PARTITION BY dataset_id, layer.id)"""
    for runs in (sample, awkward):
        exported = copy_edit_export(spark, runs.data_dir)
        files = exported.selectExpr(
            "dataset_id AS file_path", "0 AS modified_at", "text AS body"
        )
        assert_same_rows(
            parse_layer_edits(files), as_tuples(query_duckdb(layers_sql, runs.data_dir))
        )


def test_metadata_upsert_overwrites_all_fields_of_matched_entry(awkward):
    merged = awkward("catalog_metadata_upsert")
    assert merged.values("description", "data_type", outcome="updated") == [
        (None, "Raster")
    ]
    assert merged.values("lang", "data_type", outcome="inserted") == [("fr", "")]
    assert sorted(
        row["row_no"] for row in merged.output("unmatched_metadata_rows_json")
    ) == [4, 5]


def test_snapshots_accumulate_and_rerun_overwrites_same_snapshot(
    spark, awkward, out_dir
):
    for day in (1, 2, 2):
        catalog_snapshot(
            spark, awkward.data_dir, out_dir, run_time=datetime(2018, 1, day)
        )
    backups = (
        Outputs(spark, out_dir)
        .table("catalog_backups")
        .read()
        .filter("dataset_id = 'd1'")
    )
    assert_same_rows(
        backups.select(F.day("snapshot_at"), size("layers")), [(1, 4), (2, 4)]
    )
    assert {
        row["snapshot_at"].day
        for row in read_stored_rows(get_latest_write_dir(out_dir, "catalog_backups"))
    } == {2}


def test_widget_purge_is_idempotent(spark, awkward, out_dir):
    first = Run.of(unpublished_widget_purge, spark, awkward.data_dir, out_dir)
    assert [row["id"] for row in first.output("deleted_widgets")] == ["w0", "w0"]
    second = Run.of(unpublished_widget_purge, spark, awkward.data_dir, out_dir)
    assert second.values("kept_ids", "deleted_ids", dataset_id="d1") == [
        (["w1", None], [])
    ]
    assert second.report("deleted_widgets") == {"deleted": 0}

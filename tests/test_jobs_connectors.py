from datetime import date

from terraloom.plans.connectors.displacement import asylum_monthly_connector
from terraloom.plans.connectors.feeds import text_feed_connector
from tests.awkward_rows import make_landed_rows
from tests.building import Run


def test_confidential_values_are_flagged_and_malformed_files_reported(awkward):
    run = awkward("asylum_monthly_connector")
    totals = run.values("uid", "num_people", "some_stats_confidential", country="Home")
    assert totals == [("Home_2016-02-29_country_of_origin", 10, True)]
    malformed = sorted(
        row["file_path"] for row in run.output("malformed_asylum_files_json")
    )
    assert malformed == [
        "asylum/cut.json",
        "asylum/null.json",
        "asylum/object.json",
        "asylum/trailing.json",
    ]


def test_asylum_rows_are_retained_until_expired_or_table_is_cleared(
    spark, make_data, out_dir
):
    def run_connector(counts_by_year: dict, **options: object) -> list[int]:
        records = [
            {"country_of_origin": "A", "year": year, "month": 1, "value": n}
            for year, n in counts_by_year.items()
        ]
        data_dir = make_data(
            landed_files=make_landed_rows({"asylum/poll.json": records})
        )
        return Run.of(
            asylum_monthly_connector, spark, data_dir, out_dir, **options
        ).values("num_people")

    assert run_connector({2000: 1, 2017: 2}) == [1, 2]
    assert run_connector({2017: 3, 2020: 4}, run_date=date(2021, 1, 1)) == [2, 4]
    assert run_connector({2017: 5}, clear_first=True) == [5]


def test_displaced_persons_keeps_first_polled_value_even_if_null(awkward):
    counts = awkward("displaced_persons_connector")
    expected = [
        ("country_of_origin_other kind", 2),
        ("country_of_origin_refugees", None),
    ]
    assert counts.values("value_type", "num_people") == expected
    assert {row["year"] for row in counts.output("years_without_content_json")} == set(
        range(1999, 2019)
    ) - {2016}


def test_reads_only_latest_file_per_feed(awkward):
    feeds = awkward("text_feed_connector")
    assert feeds.values("uid", "value") == [
        ("sea_1868-02-07", 4.0),
        ("sea_2016-02-29", 10.0),
        ("sea_2016-03-01", None),
    ]
    match_counts = {
        row["feed"]: row["n_matching"] for row in feeds.output("unclear_feeds_json")
    }
    assert match_counts == {"V4": 0, "ice": 2, "sea": 2}


def test_row_limit_applies_per_feed(spark, make_data, out_dir):
    files = make_landed_rows(
        {
            "feeds/a/V4.txt": "2001 1 1 1\n2002 1 1 2\n2003 1 1 3",
            "feeds/b/V4.txt": "1990 1 1 9",
        }
    )
    run = Run.of(
        text_feed_connector, spark, make_data(landed_files=files), out_dir, max_rows=2
    )
    assert run.values("value") == [2.0, 3.0, 9.0]


def test_tsunami_event_times_are_parsed_and_undated_rows_reported(awkward):
    events = awkward("tsunami_event_load")
    assert events.values("line_no", "event_time")[:2] == [
        (2, "0869-07-13 01:01:01"),
        (4, "1582-10-10 00:00:59"),
    ]
    assert sorted(row["line_no"] for row in events.output("undated_tsunamis_json")) == [
        5,
        6,
        7,
        8,
        9,
    ]


def test_quoted_fields_and_malformed_project_records(awkward):
    titles = [
        title
        for _, title in awkward("investment_ranked_list").values("list_no", "title")
    ]
    assert titles == ["t", " padded ", 'Dam, "big"\r\nphase', None]
    totals = awkward("investment_totals")
    assert totals.values("country_name", "n_projects", "total_usd") == [
        ("Aland", 2, 1000.0),
        (None, 1, None),
    ]
    assert sorted(
        row["record_no"] for row in totals.output("malformed_projects_json")
    ) == [5, 6, 7]


def test_three_line_records_keep_empty_lines_and_drop_single_trailing_line(awkward):
    records = awkward("three_line_records")
    assert records.values("record_no", "name", file_path="codes/1.txt") == [
        (0, "Aland"),
        (1, ""),
        (2, "Last"),
    ]
    assert records.values("name", file_path="codes/2.txt") == ["Aland"]


def test_freshness_monitor_uses_first_matching_code_and_prunes_body_column(awkward):
    monitor = awkward("bucket_freshness_monitor")
    assert monitor.values("code", "n_objects") == [
        ("a.r", 0),
        ("air.001", 1),
        ("sea.2", 0),
    ]
    assert "body" not in monitor.plan

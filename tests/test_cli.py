from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from terraloom import cli
from terraloom.jobs import all_jobs
from tests.comparing import as_tuples


def test_options_are_derived_from_job_signatures():
    parse_args = cli.build_parser().parse_args
    args = parse_args(
        "asylum_monthly_connector --data d --out o --run-date 2020-02-03 --clear-first".split()
    )
    assert (args.run_date, args.clear_first, args.max_rows) == (
        date(2020, 2, 3),
        True,
        1_000_000,
    )
    assert parse_args("catalog_search --data d --phrases ice sea".split()).phrases == [
        "ice",
        "sea",
    ]
    assert (
        parse_args(
            "restore_catalog --path backup.csv --out o --delimiter ;".split()
        ).delimiter
        == ";"
    )


@pytest.mark.parametrize(
    "line",
    ["air_history_load --data d", "raster_cube_export --data d --out o --history some"],
)
def test_rejects_missing_or_invalid_arguments(line):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(line.split())


def test_sql_registers_input_tables_and_binds_parameters(spark, awkward):
    query = "SELECT iso3 FROM countries WHERE name = ?"
    actual = cli.sql(spark, awkward.data_dir, query=query, parameters=["Côte d'Or"])
    assert as_tuples(actual) == [("BBB",)]


def test_every_job_is_listed_in_help_and_docs():
    jobs_doc = (
        Path(__file__)
        .parents[1]
        .joinpath("docs", "jobs.md")
        .read_text(encoding="utf-8")
    )
    usage = cli.build_parser().format_help()
    assert [
        name for name in all_jobs() if f"`{name}`" not in jobs_doc or name not in usage
    ] == []

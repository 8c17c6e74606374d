"""Tests for the price, trade and country indicator jobs."""

import pytest

from terraloom.jobs import CheckFailed
from terraloom.plans.trade.census import census_employment
from terraloom.plans.trade.downscaling import check_totals
from terraloom.plans.trade.flows import trade_decoupling_streaks
from tests.awkward_rows import EDGE_CASE_TABLES
from tests.building import make_df, get_latest_write_dir
from tests.comparing import assert_matches_sql


def test_only_series_with_residual_variance_and_enough_months_are_rated(awkward):
    alerts = awkward("food_price_alerts")
    assert set(alerts.values("mp_year", mkt_name="Spiked", alert="red")) == {2006}
    assert sorted(
        row["mkt_name"] for row in alerts.output("skipped_price_series_json")
    ) == ["Short", "Straight"]


def test_refitted_model_excludes_outliers(awkward):
    ((market, trend, levels),) = awkward("price_inlier_models").values(
        "mkt_name", "daily_trend", "month_levels"
    )
    assert market == "Spiked"
    assert trend == pytest.approx(0, abs=1e-4) and levels == pytest.approx(
        [10.3] * 12, abs=0.3
    )


def test_alert_summary_is_written_as_gzipped_csv(awkward):
    summary = awkward("market_alert_summary")
    assert list(
        get_latest_write_dir(summary.out_dir, "market_alerts_csv").glob("*.csv.gz")
    )
    spike_year_rows = [
        row for row in summary.output("market_alerts_csv") if row["mp_year"] == "2006"
    ]
    assert [(row["red"], row["white"]) for row in spike_year_rows] == [("12", "")] * 2


def test_price_table_halves_are_stored_as_full_records(awkward):
    halves = awkward("price_table_halves")
    first, second = (halves.output(f"prices_half_{n}") for n in (1, 2))
    assert len(first) == halves.result.num_rows // 2 and "mp_price" in first[0]
    assert max(row["line_id"] for row in first) < min(row["line_id"] for row in second)


def test_rejected_census_lines_are_reported_with_reasons(awkward):
    reasons = sorted(
        row["problem"]
        for row in awkward("census_employment").output("rejected_census_lines_json")
    )
    assert reasons == [
        "not digits",
        "short line",
        "short line",
        "unknown country",
        "unknown industry",
    ]


@pytest.mark.parametrize(
    "job, setting",
    [(census_employment, "reuse_records"), (trade_decoupling_streaks, "reuse_sums")],
)
def test_rerun_can_reuse_stored_results(
    spark, awkward, make_data, out_dir, job, setting
):
    job(spark, awkward.data_dir, out_dir)
    code_lists_dir = make_data(code_lists=EDGE_CASE_TABLES["code_lists"])
    assert_matches_sql(
        job(spark, code_lists_dir, out_dir, **{setting: True}),
        job.__name__,
        awkward.data_dir,
    )


def test_national_totals_are_allocated_by_employment_share(awkward):
    regional = awkward("trade_downscaling")
    ores = regional.values(
        "region", "trade_value", "co2", iso3="AAA", sector="Ores", census_year=1990
    )
    assert ores == [("001000001", 3.0, 4.5), ("001000002", 3.0, 4.5)]
    changes = awkward("downscaled_change").values(
        "sector", "relative_change", region="001000001"
    )
    assert changes == [("Crops", 9999.0), ("Ores", 3.0), ("Shops", -1.0)]


def test_mismatched_regional_and_national_totals_fail_check(spark):
    schema = (
        "iso3 string, census_year int, sector string, trade_value double, co2 double"
    )
    regional = make_df(
        spark, [("AAA", 1990, "Ores", 5.0, 1.0, 100.0)], f"{schema}, workers double"
    )
    with pytest.raises(CheckFailed):
        check_totals(
            regional, make_df(spark, [("AAA", 1990, "Ores", 6.0, None)], schema)
        )


def test_streaks_reset_on_trend_change_and_after_gap(awkward):
    assert awkward("trade_decoupling_streaks").values(
        "flow_year", "trend", "streak"
    ) == [
        (1990, "start record", 1),
        (1991, "Production up, emissions down", 1),
        (1992, "Production up, emissions down", 2),
        (1993, "Rare case: world stable", 1),
        (1994, "Production down, emissions down", 1),
        (1995, "Rare case: world stable", 1),
        (2000, "start record", 1),
    ]


def test_missing_values_give_null_absolute_and_zero_relative_change(awkward):
    changes = awkward("emissions_gdp_changes")
    assert changes.values(
        "obs_year", "abs_change", "pct_change", iso3="AAA", indicator="gdp"
    )[:5] == [
        (2000, 10.0, pytest.approx(0.1)),
        (2001, None, 0.0),
        (2002, None, pytest.approx(0.1)),
        (2003, -121.0, -1.0),
        (2004, 5.0, None),
    ]
    ranges = changes.output("emissions_and_gdp_ranges_json")
    assert {
        "indicator": "gdp",
        "measure": "value",
        "minimum": 0.0,
        "maximum": 220.0,
    } in ranges


def test_perfect_and_undefined_fits_are_not_ranked(awkward):
    fits = awkward("divergence_driver_regressions")
    assert (
        fits.values("indicator", fit_rank=1) == ["imports"]
        and fits.values("indicator", fit_rank=2) == []
    )
    skipped = {
        row["indicator"]: row["skipped"]
        for row in fits.output("divergence_skipped_countries_json")
    }
    assert skipped["sparse"] == ["X00", "X01", "X02"]
    materials = awkward("material_flow_regressions")
    assert materials.values("n_countries", series_x="E:M") == [0] * 4
    assert [row["skipped"] for row in materials.output("material_fits_json")] == [
        ["Lone"]
    ] * 2

import hashlib

import numpy as np
import pytest

from terraloom.operators.regression import holdout_scores, fit_seasonal_trends
from tests.building import make_df


def test_seasonal_model_matches_least_squares_with_seasonal_dummies(spark):
    rng = np.random.default_rng(1)
    days = rng.integers(-40, 40, 500)
    seasons = days % 12
    values = 0.3 * days + np.sin(seasons) + rng.normal(size=500)
    df = make_df(
        spark,
        [("s", *row) for row in zip(days, seasons, values)],
        "k string, day int, season int, v double",
    )
    model = fit_seasonal_trends(df, ["k"], "day", "season", "v").first()

    (trend, *levels), (squared_error,), *_ = np.linalg.lstsq(
        np.column_stack([days, np.eye(12)[seasons]]), values
    )
    assert model.trend == pytest.approx(trend)
    assert model.levels == pytest.approx(dict(enumerate(levels)))
    assert model.rmse == pytest.approx(np.sqrt(squared_error / 500))


@pytest.mark.parametrize("wobble", [0.0, 1e-4])
def test_rmse_is_numerically_stable_for_near_perfect_fit(spark, wobble):
    rows = [
        ("s", day, day % 12, 1234.567 * day + sign * wobble)
        for day in range(5000)
        for sign in (1, -1)
    ]
    df = make_df(spark, rows, "k string, day int, season int, v double")
    assert fit_seasonal_trends(
        df, ["k"], "day", "season", "v"
    ).first().rmse == pytest.approx(wobble, abs=1e-7)


def test_holdout_score_excludes_training_entities(spark):
    rng = np.random.default_rng(2)
    points = {f"e{n}": (x := rng.normal(), 2 * x + rng.normal()) for n in range(12)}
    rows = [("good", name, x, y) for name, (x, y) in points.items()] + [
        ("good", "gap", 1.0, None)
    ]
    rows += [("flat", name, 0.1, y) for name, (_, y) in points.items()]
    rows += [("few", name, x, y) for name, (x, y) in list(points.items())[:6]]
    scores_df = holdout_scores(
        make_df(spark, rows, "fit string, e string, x double, y double"),
        ["fit"],
        "e",
        test_size=5,
    )
    scores = {row.fit: row for row in scores_df.collect()}

    hash_order = sorted(points, key=lambda name: hashlib.md5(name.encode()).hexdigest())
    (test_x, test_y), train_data = (
        np.array([points[name] for name in names]).T
        for names in (hash_order[:5], hash_order[5:])
    )
    residuals = test_y - np.polyval(np.polyfit(*train_data, 1), test_x)
    assert scores["good"].r_squared == pytest.approx(
        1 - np.mean(residuals**2) / test_y.var()
    )
    assert (scores["good"].tested, scores["good"].skipped) == (
        sorted(hash_order[:5]),
        ["gap"],
    )
    assert scores["flat"].r_squared is None
    assert (scores["few"].tested, scores["few"].r_squared) == (None, None)

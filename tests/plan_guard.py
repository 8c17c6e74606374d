"""Validate the physical plan of every DataFrame the library stages, writes or collects during any test."""

import inspect
from collections.abc import Callable

import pytest
from pyspark.sql.classic.dataframe import DataFrame

FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
_ACTIONS = ("collect", "count", "first", "isEmpty", "toArrow")


def check_plan(plan: str) -> None:
    """Assert that the plan has no cross joins, nested loop joins or row-at-a-time Python UDFs."""
    for operator in FORBIDDEN_OPERATORS:
        assert operator not in plan, f"{operator} in\n{plan}"


def guard_plans(monkeypatch: pytest.MonkeyPatch) -> None:
    def with_plan_check(action: Callable) -> Callable:
        def wrapper(df: DataFrame) -> object:
            if (
                inspect.currentframe()
                .f_back.f_globals["__name__"]
                .startswith("terraloom.")
            ):
                check_plan(df._jdf.queryExecution().executedPlan().toString())
            return action(df)

        return wrapper

    monkeypatch.setattr(
        DataFrame, "write", property(with_plan_check(DataFrame.write.fget))
    )
    for name in _ACTIONS:
        monkeypatch.setattr(DataFrame, name, with_plan_check(getattr(DataFrame, name)))

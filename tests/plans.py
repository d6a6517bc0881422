"""Capture every physical plan a job executes, including those of intermediate DataFrames."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql.classic.dataframe import DataFrame

ACTIONS = ("collect", "count", "isEmpty", "toArrow")


@contextmanager
def watching_plans(watch: Callable[[str], None]) -> Iterator[None]:
    """Call `watch` with the physical plan of each DataFrame that is written or collected."""

    def wrap_action(action):
        def wrapper(df):
            watch(df._jdf.queryExecution().sparkPlan().toString())
            return action(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ACTIONS:
            patch.setattr(DataFrame, name, wrap_action(getattr(DataFrame, name)))
        patch.setattr(DataFrame, "write", property(wrap_action(DataFrame.write.fget)))
        yield

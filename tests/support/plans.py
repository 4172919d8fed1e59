"""Capture and inspect the physical plans executed by a job."""

import re

from pyspark.sql.classic.dataframe import DataFrame

# Cartesian and nested loop joins, and row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
# A window spec that starts with its ordering or frame has no PARTITION BY clause.
_UNPARTITIONED_WINDOW = re.compile(
    r"windowspecdefinition\((?:specified|\S+ (?:ASC|DESC))"
)


def get_query_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def capture_plans(monkeypatch, callback):
    """Call ``callback`` with the plan of each DataFrame just before it is written or collected."""

    def wrap_action(action):
        def wrapper(df):
            callback(get_query_plan(df))
            return action(df)

        return wrapper

    monkeypatch.setattr(DataFrame, "collect", wrap_action(DataFrame.collect))
    monkeypatch.setattr(DataFrame, "write", property(wrap_action(DataFrame.write.fget)))


def assert_scalable(plan):
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert not _UNPARTITIONED_WINDOW.search(plan)

"""Helpers for inspecting the physical plan of an executed DataFrame."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return the final adaptive query execution (AQE) plan as text."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_generated_rows(df: DataFrame) -> int:
    """Return the total output row count of the plan's generators, such as ``explode``."""
    return sum(
        _iter_metric_values(
            df._jdf.queryExecution().executedPlan(), "Generate", "numOutputRows"
        )
    )


def max_shuffle_rows(df: DataFrame) -> int:
    """Execute the query and return the maximum number of rows written by a single shuffle."""
    df.toArrow()
    plan = df._jdf.queryExecution().executedPlan()
    return max(_iter_metric_values(plan, "Exchange", "shuffleRecordsWritten"))


def _iter_metric_values(node, node_name: str, metric_name: str) -> Iterator[int]:
    if node.nodeName() == node_name:
        yield node.metrics().apply(metric_name).value()
    if node.nodeName() == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif node.nodeName().endswith("QueryStage"):
        children = [node.plan()]
    else:
        children = map(node.children().apply, range(node.children().size()))
    for child in children:
        yield from _iter_metric_values(child, node_name, metric_name)

"""Collects shuffle metrics from a query's physical plan."""

from pyspark.sql import DataFrame


def collect_shuffle_stats(df: DataFrame) -> list[tuple[set[str], int]]:
    """Execute `df` and return the columns and row count of each shuffle. Adaptive query execution must be disabled."""
    df.collect()
    shuffles = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            shuffles.append(
                (
                    set(node.schema().fieldNames()),
                    node.metrics().apply("shuffleRecordsWritten").value(),
                )
            )
    return shuffles

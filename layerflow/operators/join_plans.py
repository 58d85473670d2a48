"""How Spark joined two tables in the end: the choices of adaptive execution, read from the finished plan."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

JOINS = {"BroadcastHashJoinExec": "broadcast", "ShuffledHashJoinExec": "shuffled hash", "SortMergeJoinExec": "sort merge"}


@contextmanager
def settings(spark: SparkSession, **values: str) -> Iterator[None]:
    """Session settings (below ``spark.sql``, ``__`` for a dot) that hold inside the block only."""
    names = {f"spark.sql.{k.replace('__', '.')}": v for k, v in values.items()}
    before = {k: spark.conf.get(k, None) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _nodes(plan) -> Iterator:
    """All operators of a plan, those of finished stages included."""
    yield plan
    name = plan.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        yield from _nodes(plan.executedPlan())
    elif name.endswith("QueryStageExec"):
        yield from _nodes(plan.plan())
    else:
        children = plan.children()
        for i in range(children.size()):
            yield from _nodes(children.apply(i))


def run_and_describe(df: DataFrame) -> dict[str, object]:
    """Run a query with one join; tell how it was joined and how shuffle partitions were read.

    ``join_kind`` is what ran, ``planned_kind`` what was planned before sizes
    were known. ``skewed_partitions`` counts shuffle partitions that were split
    because they were much larger than others, and ``splits`` their parts.
    """
    execution = df._jdf.queryExecution()
    root = execution.executedPlan()
    adaptive = root.getClass().getSimpleName() == "AdaptiveSparkPlanExec"
    planned = [n.getClass().getSimpleName() for n in _nodes(root.initialPlan() if adaptive else root)]
    # Counting the physical rows runs this very plan, and no copy of it.
    result_rows = execution.toRdd().count()
    nodes = list(_nodes(root))
    kinds = [n.getClass().getSimpleName() for n in nodes]

    def total(metric: str) -> int:
        metrics = [n.metrics() for n, k in zip(nodes, kinds, strict=True) if k == "AQEShuffleReadExec"]
        return sum(m.apply(metric).value() for m in metrics if m.contains(metric))

    return {
        "planned_kind": next((JOINS[k] for k in planned if k in JOINS), None),
        "join_kind": next((JOINS[k] for k in kinds if k in JOINS), None),
        "skewed_partitions": total("numSkewedPartitions"), "splits": total("numSkewedSplits"), "result_rows": result_rows,
    }

"""Helpers for reading runtime metrics from executed queries."""

from collections.abc import Callable, Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def collect_plan_metrics(df: DataFrame, prefix: str, metric: str) -> list[int]:
    """Execute ``df`` and return ``metric`` for each physical plan node whose name starts with ``prefix``."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return [
        node.metrics().apply(metric).value()
        for node in _walk_plan_nodes(plan)
        if node.nodeName().startswith(prefix)
    ]


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of rows its stages read from files."""
    scala_sc = spark.sparkContext._jsc.sc()
    first_job = scala_sc.dagScheduler().numTotalJobs()
    action()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job, scala_sc.dagScheduler().numTotalJobs()),
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        scala_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def _walk_plan_nodes(node: JavaObject) -> Iterator[JavaObject]:
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan_nodes(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan_nodes(node.plan())
    else:
        yield node
        for index in range(node.children().size()):
            yield from _walk_plan_nodes(node.children().apply(index))

"""Backfill a streaming job's tables by replaying historical data through it."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.skew import rebalance_partitions
from riskloom.streaming.job import StreamingJob

DEFAULT_NUM_DELIVERIES = 3
MAX_DELIVERY_ROWS = 500_000_000


def split_into_deliveries(
    df: DataFrame, order_by: Column | str, num_deliveries: int = DEFAULT_NUM_DELIVERIES
) -> list[DataFrame]:
    """Split `df` into consecutive `order_by` ranges of roughly equal size, using more ranges for large inputs."""
    num_deliveries = max(num_deliveries, math.ceil(df.count() / MAX_DELIVERY_ROWS))
    order_by = F.col(order_by) if isinstance(order_by, str) else order_by
    quantiles = [i / num_deliveries for i in range(1, num_deliveries)]
    bounds = (
        df.agg(F.percentile_approx(order_by, quantiles)).first()[0]
        if quantiles
        else None
    ) or []
    lower_predicates = [F.lit(True), *(order_by > bound for bound in bounds)]
    upper_predicates = [*(order_by <= bound for bound in bounds), F.lit(True)]
    return [
        df.filter(lower & upper)
        for lower, upper in zip(lower_predicates, upper_predicates)
    ]


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay(deliveries: Iterable[DataFrame], job: StreamingJob) -> None:
    """Append each delivery to the job's input directory, then run the job from its checkpoint until caught up."""
    input_dir = f"{job.folder}/inbox"
    for delivery in deliveries:
        rebalance_partitions(delivery).write.mode("append").parquet(input_dir)
        await_queries(
            job.start(job.spark.readStream.schema(delivery.schema).parquet(input_dir))
        )

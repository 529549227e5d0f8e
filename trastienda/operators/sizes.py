"""DataFrame size estimates from plan statistics, as in explain("cost"), without running a job."""

from __future__ import annotations

from pyspark.sql import DataFrame


def broadcast_limit(df: DataFrame) -> int:
    """spark.sql.autoBroadcastJoinThreshold in bytes: how much the session lets one task hold."""
    return df._jdf.sparkSession().sessionState().conf().autoBroadcastJoinThreshold()


def estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses to decide whether to broadcast `df`."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def has_small_input(df: DataFrame) -> bool:
    """Return whether every table that `df` reads is within the broadcast threshold."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    limit = broadcast_limit(df)
    return all(
        scans.apply(i).stats().sizeInBytes() <= limit for i in range(scans.size())
    )

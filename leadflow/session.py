"""Spark settings that suit these jobs on a large cluster.

`apply_recommended(spark)` sets each one only where the session has no value
of its own, so a cluster's configuration always wins.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED: dict[str, str] = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed join
    # partitions (a hot phone or placeholder document), convert joins to
    # broadcast when a side turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Large Parquet splits; the attempt table is read once per report.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Streaming state (deduplicated dialer ids) kept off-heap and spillable.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended(spark: SparkSession) -> None:
    for key, value in RECOMMENDED.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)

"""Estimates of cluster parallelism and table size that do not trigger a Spark job.

They are only used to choose an execution strategy and never affect results.
"""

from pyspark.sql import DataFrame, SparkSession

MIN_BYTES_PER_TASK = 2**20


def get_target_partition_count(spark: SparkSession) -> int:
    """Return the number of partitions to use for a large table on this cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by `explain("cost")`, which Spark derives from file sizes."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether `df` is within the session's broadcast join threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def repartition_by_size(df: DataFrame, *partition_by: str) -> DataFrame:
    """Repartition across all cores before expensive work, using more partitions for large tables.

    Without an explicit count, Spark would coalesce small partitions regardless of per-row cost.
    """
    spark = df.sparkSession
    n_partitions = min(
        get_target_partition_count(spark), estimate_size_bytes(df) // MIN_BYTES_PER_TASK
    )
    return df.repartition(
        max(n_partitions, spark.sparkContext.defaultParallelism), *partition_by
    )

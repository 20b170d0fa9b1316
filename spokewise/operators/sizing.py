"""Size estimates for choosing between small-table and scalable execution strategies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Storage size of a report with a few hundred rows.
REPORT_BYTES = 16 * 1024
# Adaptive query execution would coalesce a shuffle of this size into one partition anyway.
ONE_TASK_BYTES = 1024 * 1024
# Minimum row count that justifies a separate task.
MIN_TASK_ROWS = 20_000
# Stored bytes per join task. Sorting or grouping expands them roughly 30x.
JOIN_TASK_BYTES = 8 * 1024 * 1024
HASH_TABLE_BYTES = 2 * JOIN_TASK_BYTES
# Cap on join tasks per shuffle partition, for tables whose size Spark overestimates.
MAX_JOIN_TASKS_PER_PARTITION = 16


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. It tends to be high after joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the table is within the session's broadcast threshold."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def hash_slices(df: DataFrame) -> int:
    """Return the minimum number of equal-sized partitions that each fit in a task's memory."""
    return -(-estimated_bytes(df) // HASH_TABLE_BYTES)


def fits_hash_join(df: DataFrame, num_partitions: int) -> bool:
    """Return whether each of ``num_partitions`` equal-sized partitions fits in a task's memory."""
    return hash_slices(df) <= num_partitions


def fits_plain_window(df: DataFrame, by: Sequence[str] = ()) -> bool:
    """Return whether the table is small enough that its groups need not be split across tasks.

    An unpartitioned window always runs in a single task, so it uses the stricter threshold.
    """
    return estimated_bytes(df) <= (ONE_TASK_BYTES if by else REPORT_BYTES)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions."""
    return df.sparkSession._jconf.numShufflePartitions()


def estimate_task_count(df: DataFrame, growth: float) -> int:
    """Estimate the number of tasks needed to process ``growth`` times the table's size.

    The estimate is capped at the shuffle partition count, but is never below the number of cores.
    """
    spark = df.sparkSession
    num_tasks = int(
        estimated_bytes(df) * growth // spark._jconf.filesMaxPartitionBytes()
    )
    return max(
        spark.sparkContext.defaultParallelism, min(num_tasks, shuffle_partitions(df))
    )


def estimate_join_task_count(*tables: DataFrame, parts: int = 1) -> int:
    """Estimate a join's task count, targeting ``parts * JOIN_TASK_BYTES`` per table per task.

    The result is never below the number of cores.
    """
    num_tasks = -(-max(map(estimated_bytes, tables)) // (parts * JOIN_TASK_BYTES))
    max_tasks = MAX_JOIN_TASKS_PER_PARTITION * shuffle_partitions(tables[0])
    return max(
        tables[0].sparkSession.sparkContext.defaultParallelism,
        min(num_tasks, max_tasks),
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    An input whose scan tasks already saturate the cluster is not shuffled.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    is_small = estimated_bytes(df) < cores * spark._jconf.filesMaxPartitionBytes()
    return df.repartition(cores) if is_small else df

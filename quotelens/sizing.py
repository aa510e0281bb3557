"""Plan-based DataFrame size estimates and partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotelens.session import materialize

SMALL_TABLE_SETTING = "spark.quotelens.smallTableBytes"
DEFAULT_SMALL_TABLE_BYTES = 10 * 1024 * 1024

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def is_small(df: DataFrame, times: int = 1) -> bool:
    """Return whether the estimated size of ``df`` is at most ``times`` the small-table threshold.

    Does not trigger a job. The optimizer's estimate is based on input file sizes and is not
    reduced by filters or grouping. An unknown size is treated as large.
    """
    threshold = int(
        df.sparkSession.conf.get(SMALL_TABLE_SETTING, str(DEFAULT_SMALL_TABLE_BYTES))
    )
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= times * threshold


def choose_num_partitions(df: DataFrame) -> int:
    """Return the shuffle partition count, capped at one per core if each partition stays small.

    Intended for caches and streaming state, whose partitions Spark does not coalesce automatically.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
    cores = spark.sparkContext.defaultParallelism
    return (
        min(shuffle_partitions, cores)
        if is_small(df, times=cores)
        else shuffle_partitions
    )


def ensure_min_parallelism(stored_df: DataFrame) -> DataFrame:
    """Repartition a stored table for compute-heavy work if it has fewer files than cores."""
    cores = stored_df.sparkSession.sparkContext.defaultParallelism
    has_enough_files = len(stored_df.inputFiles()) >= cores
    return (
        stored_df
        if has_enough_files
        else materialize(stored_df.repartition(cores), "spread")
    )

"""Repartitioning helpers for stages that do far more work than their input size suggests."""

from pyspark.sql import DataFrame


def get_shuffle_partition_count(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions, before any adaptive coalescing."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hash_repartition(
    df: DataFrame, *keys: str, at_most: int | None = None
) -> DataFrame:
    """Hash-partition across all shuffle partitions, up to ``at_most``, regardless of data size.

    Spark sizes tasks by their input, so data that is about to be exploded or reused repeatedly
    would otherwise be processed by only a few tasks.
    """
    num_partitions = get_shuffle_partition_count(df)
    return df.repartition(min(num_partitions, at_most or num_partitions), *keys)

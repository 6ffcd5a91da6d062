"""An aggregate table that is updated incrementally by a stream."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ordermill.sources.partitioned_table import PartitionedTable


@dataclass(frozen=True)
class IncrementalAggregateTable:
    """A table that stores the result of applying ``combine`` to all rows added so far.

    ``combine`` must be able to re-aggregate its own output, like sum or min, and must not merge
    rows across partitions. A micro-batch rewrites only the partitions that it touches.

    Unlike Spark's state store, this leaves adaptive query execution enabled for a batch's joins,
    and keeps non-expiring state in Parquet, where any tool can read it.
    """

    table: PartitionedTable
    combine: Callable[[DataFrame], DataFrame]

    def add(self, df: DataFrame, label: str) -> None:
        """Merge in rows that match the table's schema, unless ``label`` is already committed."""
        version = self.table.version()
        merged_df = self.combine(df.unionByName(self.table.read_touched(df)))
        self.table.replace_partitions(merged_df, label, based_on=version)

    def read(self) -> DataFrame:
        """Return the aggregate as of the last completed batch."""
        return self.table.read()

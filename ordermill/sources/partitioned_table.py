"""Tables where a write overwrites only the partitions it has rows for."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from ordermill.sources.stored_table import Commit, StoredTable


class PartitionedTable(StoredTable):
    """A table with Spark-style dynamic partition overwrite that is atomic across partitions."""

    def replace_partitions(
        self, df: DataFrame, label: str | None = None, based_on: int | None = None
    ) -> Commit:
        """Overwrite each partition present in ``df`` with its rows from ``df``."""
        return self.append(df, label, based_on=based_on)

    def read_touched(self, df: DataFrame) -> DataFrame:
        """Read the stored partitions that ``df`` has rows for, pruning all others."""
        paths = self._newest_partitions(None)
        if not paths:
            return self._load([])
        # Safe to collect: the partition count is bounded by the calendar or a fixed bucket count.
        partition_values = (
            df.selectExpr(f"string({self.spec.partition.expression})")
            .distinct()
            .collect()
        )
        return self._load(
            [paths[value] for (value,) in partition_values if value in paths]
        )

    def paths(self, commits: Iterable[Commit] | None = None) -> list[str]:
        return list(self._newest_partitions(commits).values())

    def row_count(self) -> int:
        return self.read().count()

    def _newest_partitions(self, commits: Iterable[Commit] | None) -> dict[str, str]:
        per_commit = map(self._partitions, super().paths(commits))
        return {
            value: path
            for partitions in per_commit
            for value, path in partitions.items()
        }

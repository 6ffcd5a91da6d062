"""A file-based warehouse, laid out as ``<location>/<layer>/<table>``."""

import json
from collections.abc import Iterable, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from ordermill.schemas import BASE_TABLES, TableSpec
from ordermill.session import run_concurrently, warn_if_skew_detection_disabled
from ordermill.sources.files import Files
from ordermill.sources.partitioned_table import PartitionedTable
from ordermill.sources.scratch import scratch_folder
from ordermill.sources.stored_table import StoredTable

_ORIGIN = "_origin.json"


class Warehouse:
    """The tables under ``location``. All state is stored in files, so any process can open them.

    A plain directory of ``<table>.parquet`` files is also valid; they become the initial data.
    """

    def __init__(self, spark: SparkSession, location: str):
        warn_if_skew_detection_disabled(spark)
        self.spark = spark
        self._files = Files(spark, str(location))
        self.location = self._files.absolute(str(location))
        self._initial = self._initial_paths()
        self._tables: dict[TableSpec, StoredTable] = {}

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        location: str | None = None,
        tables: Iterable[TableSpec] = BASE_TABLES,
    ) -> Self:
        """Create any missing ``tables`` as empty tables. ``location`` defaults to scratch space."""
        warehouse = cls(spark, location or scratch_folder(spark, "warehouse"))
        missing_tables = [
            warehouse.table(spec) for spec in tables if not warehouse.has(spec)
        ]
        run_concurrently(spark, [table.truncate for table in missing_tables])
        return warehouse

    def clone(
        self, location: str | None = None, keep: Sequence[TableSpec] = BASE_TABLES
    ) -> Self:
        """Create a shallow clone of the tables in ``keep``. All other tables start empty.

        No data is copied: the clone reads the current files and writes to its own location, by
        default in scratch space. This makes it cheap to test a load on real data.
        """
        location = location or scratch_folder(self.spark, "warehouse")
        manifest = {spec.name: [] for spec in BASE_TABLES if spec not in keep}
        manifest |= {
            spec.name: self.table(spec).paths() for spec in keep if self.has(spec)
        }
        Files(self.spark, location).create(
            f"{location}/{_ORIGIN}", json.dumps(manifest, indent=2)
        )
        return type(self)(self.spark, location)

    def has(self, spec: TableSpec) -> bool:
        """Return whether the table exists, even if it is empty."""
        return spec.name in self._initial or bool(self.table(spec).commits())

    def table(self, spec: TableSpec) -> StoredTable:
        if spec not in self._tables:
            initial_paths = self._initial.get(spec.name, ())
            table_cls = (
                PartitionedTable
                if spec.partition and spec.partition.replaced
                else StoredTable
            )
            self._tables[spec] = table_cls(
                self.spark, spec, self.folder(spec), initial_paths
            )
        return self._tables[spec]

    def existing(self, spec: TableSpec) -> StoredTable:
        """Return the table, raising if it is a missing base table.

        Without this check, a mistyped location would look like an empty warehouse.
        """
        if spec in BASE_TABLES and not self.has(spec):
            raise FileNotFoundError(f"there is no table {spec.name} in {self.location}")
        return self.table(spec)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current snapshot of a table."""
        return self.existing(spec).read()

    def folder(self, spec: TableSpec) -> str:
        return f"{self.location}/{spec.layer}/{spec.name}"

    def progress_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse."""
        return f"{self.location}/progress/{stream_name}"

    def _initial_paths(self) -> dict[str, list[str]]:
        names = self._files.names(self.location)
        if _ORIGIN in names:
            return json.loads(self._files.read(f"{self.location}/{_ORIGIN}"))
        return {
            name.removesuffix(".parquet"): [f"{self.location}/{name}"]
            for name in names
            if name.endswith(".parquet")
        }

"""Load the star schema from staging: merge both dimensions, then append the new facts."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Self

from pyspark.sql import DataFrame

from ordermill.entities import DIMENSIONS, ORDERS, Entity
from ordermill.functions.times import timestamp_literal, utc_now
from ordermill.operators.joins import few_without_keys_of, prune_history
from ordermill.operators.staging import current_versions, latest_valid_per_id
from ordermill.operators.star import (
    has_both_keys,
    get_max_referenced_keys,
    merge_dimension,
    build_new_facts,
    with_dimension_keys,
    with_surrogate_keys,
)
from ordermill.plans.run_log import LoadResult, run_logged
from ordermill.schemas import (
    CORE_LAYER,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_ORDER,
    ORDERS_STG,
    RAW_TABLES,
    TableSpec,
)
from ordermill.session import run_concurrently
from ordermill.sources.scratch import materialized
from ordermill.sources.stored_table import (
    Commit,
    changes_after,
    latest_version,
    last_rewrite_version,
)
from ordermill.sources.warehouse import Warehouse

# Staged orders that incremental loads have read but could not yet match to both dimensions. Each
# commit is labelled with the checkpoint of the load that wrote it.
ORDER_BACKLOG = TableSpec("staging", "order_backlog", ORDERS_STG.columns)

Check = Callable[[Warehouse], None]


@dataclass(frozen=True)
class _LoadCheckpoint:
    """The order staging and fact table versions a load last read, and the maximum keys it saw."""

    staging_write: int
    fact_write: int
    keys_in_use: Mapping[Entity, int]

    @classmethod
    def saved_in(cls, warehouse: Warehouse) -> Self | None:
        commits = warehouse.table(ORDER_BACKLOG).commits()
        if not commits:
            return None
        staging_version, fact_version, *max_keys = map(
            int, commits[-1].label.split("_")
        )
        return cls(
            staging_version, fact_version, dict(zip(DIMENSIONS, max_keys, strict=True))
        )

    def __str__(self) -> str:
        max_keys = [self.keys_in_use[entity] for entity in DIMENSIONS]
        return "_".join(map(str, [self.staging_write, self.fact_write, *max_keys]))


def load_core(
    warehouse: Warehouse,
    run_time: datetime | None = None,
    incremental: bool = False,
    before_facts: Check | None = None,
) -> LoadResult:
    """Update the star schema from staging and log the number of new facts.

    Dimensions are committed before any fact references their keys, so a failure between the two
    steps leaves the warehouse consistent and the load can be rerun. The ``before_facts`` hook runs
    between the steps and can abort the load by raising an exception. An ``incremental`` load
    appends the same facts, but reads only newly staged and backlogged orders.
    """
    run_time = run_time or utc_now()

    def load_tables() -> tuple[int, int]:
        max_keys = load_dimensions(warehouse, run_time)
        if before_facts:
            before_facts(warehouse)
        if incremental:
            return _append_recent_facts(warehouse, run_time, max_keys).row_count, 0
        return _append_all_facts(warehouse, run_time).row_count, 0

    return run_logged(warehouse, CORE_LAYER, load_tables)


def load_dimensions(warehouse: Warehouse, run_time: datetime) -> Mapping[Entity, int]:
    """Merge both dimensions and return the maximum keys in the facts, which all new keys exceed."""
    max_keys = get_max_fact_keys(warehouse)
    merges = [
        partial(load_dimension, warehouse, entity, run_time, max_key)
        for entity, max_key in max_keys.items()
    ]
    run_concurrently(warehouse.spark, merges)
    return max_keys


def get_max_fact_keys(warehouse: Warehouse) -> Mapping[Entity, int]:
    """Return each dimension's maximum key in the facts, without rereading checkpointed commits."""
    facts = warehouse.existing(FACT_ORDER)
    checkpoint = _LoadCheckpoint.saved_in(warehouse)
    if not checkpoint:
        return get_max_referenced_keys(facts.read())
    new_commits = changes_after(checkpoint.fact_write, facts.commits())
    new_max_keys = get_max_referenced_keys(facts.written_by(new_commits))
    return {
        entity: max(key, checkpoint.keys_in_use[entity])
        for entity, key in new_max_keys.items()
    }


def load_dimension(
    warehouse: Warehouse, entity: Entity, run_time: datetime, keys_above: int = 0
) -> Commit:
    """Merge the current staged records into the dimension, with new keys above ``keys_above``.

    ``updated_at`` is set to the run time for every staged ID, even if its attributes are unchanged.
    """
    dimension = warehouse.existing(entity.core)
    version = dimension.version()
    with materialized(
        current_versions(warehouse.read(entity.staging), entity)
    ) as current:
        source = current.withColumn("updated_at", timestamp_literal(run_time))
        merged = merge_dimension(dimension.read(), source, entity, keys_above)
        return dimension.replace(merged, based_on=version)


def rebuild(
    source: Warehouse, location: str | None = None, run_time: datetime | None = None
) -> Warehouse:
    """Rebuild the star schema in a new warehouse directly from the raw layer of ``source``.

    ``source`` is not modified, so it can serve reports until cutover. The new warehouse has no
    record of which files were ingested, so its ingestion must start with a reload.
    """
    run_time = run_time or utc_now()
    warehouse = source.clone(location, keep=RAW_TABLES)

    def get_latest_records(entity: Entity) -> DataFrame:
        return latest_valid_per_id(warehouse.read(entity.raw), entity).select(
            *entity.fields
        )

    def build_dimension(entity: Entity) -> Commit:
        dimension = with_surrogate_keys(get_latest_records(entity), entity)
        return warehouse.table(entity.core).replace(dimension, now=run_time)

    run_concurrently(
        warehouse.spark, [partial(build_dimension, entity) for entity in DIMENSIONS]
    )
    facts = with_dimension_keys(get_latest_records(ORDERS), *read_dimensions(warehouse))
    warehouse.table(FACT_ORDER).append(facts, now=run_time)
    return warehouse


def read_dimensions(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Read the customer and product dimensions."""
    return warehouse.read(DIM_CUSTOMER), warehouse.read(DIM_PRODUCT)


def _append_all_facts(warehouse: Warehouse, run_time: datetime) -> Commit:
    facts = warehouse.table(FACT_ORDER)
    version = facts.version()
    new_facts = build_new_facts(
        warehouse.read(ORDERS_STG), facts.read(), *read_dimensions(warehouse)
    )
    return facts.append(new_facts, now=run_time, based_on=version)


def _append_recent_facts(
    warehouse: Warehouse, run_time: datetime, max_keys: Mapping[Entity, int]
) -> Commit:
    """Append facts for newly staged and backlogged orders.

    The backlog and its checkpoint are committed last. If the load fails before then, a retry
    rereads the same orders and skips those already loaded.
    """
    staging, facts, backlog = map(
        warehouse.existing, (ORDERS_STG, FACT_ORDER, ORDER_BACKLOG)
    )
    fact_commits = facts.commits()
    staging_commits = staging.commits()
    checkpoint = _LoadCheckpoint.saved_in(warehouse)
    # After a staging rewrite, new rows cannot be distinguished from old ones.
    if checkpoint and last_rewrite_version(staging_commits) <= checkpoint.staging_write:
        new_commits = changes_after(checkpoint.staging_write, staging_commits)
        staged = staging.written_by(new_commits)
        staged_count = sum(commit.row_count for commit in new_commits)
        pruned_facts = prune_history(
            facts.read(), staged, "order_id", facts.row_count(), staged_count
        )
        # The backlog has already been checked against all facts up to the checkpoint.
        recent_facts = facts.written_by(
            changes_after(checkpoint.fact_write, fact_commits)
        )
        candidates = staged.union(backlog.read())
        loaded = pruned_facts.union(recent_facts)
    else:
        candidates = staging.read(staging_commits)
        loaded = facts.read()
    pending = few_without_keys_of(candidates, loaded, "order_id")

    new_checkpoint = _LoadCheckpoint(
        latest_version(staging_commits), latest_version(fact_commits), max_keys
    )
    keyed_orders = with_dimension_keys(pending, *read_dimensions(warehouse), how="left")
    with materialized(keyed_orders, warehouse.spark) as orders:
        matched = orders.filter(has_both_keys())
        append_commit = facts.append(
            matched, now=run_time, based_on=latest_version(fact_commits)
        )
        backlog.replace(orders.filter(~has_both_keys()), str(new_checkpoint))
    return append_commit

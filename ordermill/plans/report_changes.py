"""Publish a change feed for the sales report, so that consumers can keep their copies in sync."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from ordermill.entities import DIMENSIONS, Entity
from ordermill.operators.joins import as_lookup, skew_safe_join
from ordermill.operators.star import sales_report
from ordermill.schemas import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_ORDER,
    INTEGER,
    SALES_REPORT,
    TEXT,
    TIMESTAMP,
    TableSpec,
)
from ordermill.sources.scratch import materialize, materialized
from ordermill.sources.stored_table import changes_after, last_rewrite_version
from ordermill.sources.warehouse import Warehouse

REPORT_CHANGES = TableSpec(
    "reporting",
    "report_changes",
    {
        **SALES_REPORT.columns,
        "change_type": TEXT,
        "copies": INTEGER,
        "run_time": TIMESTAMP,
    },
    time_column="run_time",
)


class ReportChanges:
    """Change feed of the sales report between publications, each stamped with its ``run_time``.

    To apply the feed, remove ``copies`` occurrences of each ``update_before`` row and add as many
    of each ``update_after`` and ``insert`` row as its ``copies`` gives. Every commit is labelled
    with the star schema versions it reflects, so the next run publishes a failed run's changes.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table(REPORT_CHANGES)
        self._star = [
            warehouse.existing(spec) for spec in (FACT_ORDER, DIM_CUSTOMER, DIM_PRODUCT)
        ]

    def begin(self) -> None:
        """Record the current report as the consumers' baseline, unless one already exists."""
        if not self._published():
            self.table.truncate(_version_label(self._versions()))

    def publish(self, run_time: datetime | None = None) -> None:
        """Append the changes since the last publication, or since ``begin``.

        Changes to an order with a single fact row are derived directly from that row. Full report
        rows are diffed only for other orders, or if the fact table was rewritten or a dimension
        has duplicate keys.
        """
        self.begin()
        base_version = self.table.version()
        old_versions = self._published()
        new_versions = self._versions()
        (old_facts, *old_dimensions), (facts, *dimensions) = self._read(
            old_versions
        ), self._read(new_versions)
        fact_commits = [
            commit
            for commit in self._star[0].commits()
            if commit.number <= new_versions[0]
        ]
        changes = []
        if last_rewrite_version(fact_commits) <= old_versions[0]:
            dimension_diffs = list(
                map(_compare_by_key, DIMENSIONS, old_dimensions, dimensions)
            )
            if all(diff.filter("is_repeated").isEmpty() for diff in dimension_diffs):
                added_facts = self._star[0].written_by(
                    changes_after(old_versions[0], fact_commits)
                )
                unique_facts, facts = _split_unique_and_duplicate_facts(
                    old_facts, added_facts
                )
                old_facts = facts.filter("is_old")
                changes.append(_diff_unique_facts(unique_facts, dimension_diffs))
        old_report = sales_report(old_facts, *old_dimensions)
        with materialized(
            diff_row_counts(old_report, sales_report(facts, *dimensions))
        ) as row_diffs:
            change_rows = reduce(
                DataFrame.unionByName, changes, with_change_types(row_diffs, old_report)
            )
            self.table.append(
                change_rows,
                _version_label(new_versions),
                run_time,
                based_on=base_version,
            )

    def _read(self, versions: Sequence[int]) -> list[DataFrame]:
        return [
            table.read_version(version)
            for table, version in zip(self._star, versions, strict=True)
        ]

    def _versions(self) -> list[int]:
        return [table.version() for table in self._star]

    def _published(self) -> list[int]:
        labels = [commit.label.split("_") for commit in self.table.commits()]
        return next(
            (
                [*map(int, versions)]
                for prefix, *versions in reversed(labels)
                if prefix == "star"
            ),
            [],
        )


def diff_row_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row whose count changed, with the signed difference in ``gained``."""
    signed_rows = before.selectExpr("*", "-1 AS gained").union(
        after.selectExpr("*", "1")
    )
    return (
        signed_rows.groupBy(*before.columns)
        .agg(F.sum("gained").alias("gained"))
        .filter("gained <> 0")
    )


def with_change_types(row_diffs: DataFrame, old_report: DataFrame) -> DataFrame:
    """Derive ``change_type`` and ``copies`` from the materialized output of ``diff_row_counts``."""
    changed_rows = old_report.join(
        row_diffs.select("order_id"), "order_id", "left_semi"
    )
    reported_order_ids = changed_rows.selectExpr(
        "order_id", "true AS was_reported"
    ).distinct()
    return skew_safe_join(row_diffs, reported_order_ids, "order_id", "left").selectExpr(
        *SALES_REPORT.columns,
        """CASE WHEN gained < 0 THEN 'update_before' WHEN was_reported THEN 'update_after'
                ELSE 'insert' END AS change_type""",
        "abs(gained) AS copies",
    )


def _compare_by_key(entity: Entity, old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each key's new attributes in ``now`` and, if ``is_changed``, old ones in ``was``."""
    key = entity.surrogate_key
    attributes = struct(*entity.fields)
    return materialize(
        old.select(key, attributes.alias("was"))
        .unionByName(new.select(key, attributes.alias("now")), allowMissingColumns=True)
        .dropna(subset=[key])
        .groupBy(key)
        .agg(
            F.max("was").alias("was"),
            F.max("now").alias("now"),
            expr("greatest(count(was), count(now)) > 1 AS is_repeated"),
        )
        .withColumn("is_changed", expr("NOT (was <=> now)"))
        .withColumn("was", expr("if(is_changed, was, NULL)"))
    )


def _split_unique_and_duplicate_facts(
    old_facts: DataFrame, added_facts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split facts into those with a unique order id and the rest, adding an ``is_old`` flag."""
    facts = old_facts.selectExpr("*", "true AS is_old").union(
        added_facts.selectExpr("*", "false")
    )
    duplicate_ids = (
        facts.groupBy("order_id").count().filter("count > 1 OR order_id IS NULL")
    )
    duplicate_ids = as_lookup(materialize(duplicate_ids.select("order_id")))
    duplicate_facts = materialize(
        skew_safe_join(facts, duplicate_ids, "order_id", "left_semi")
    )
    return (
        skew_safe_join(facts, duplicate_ids, "order_id", "left_anti"),
        duplicate_facts,
    )


def _diff_unique_facts(
    facts: DataFrame, dimension_diffs: Sequence[DataFrame]
) -> DataFrame:
    """Return any before and after report rows for new facts and facts whose dimensions changed."""
    affected_facts = _filter_by_changed_keys(
        facts.filter("is_old"), dimension_diffs
    ).union(facts.filter("NOT is_old"))
    old_attributes = {}
    for entity, diff in zip(DIMENSIONS, dimension_diffs, strict=True):
        join_key, prefix = entity.surrogate_key, entity.folder
        columns = [
            f"{column} AS {prefix}_{column}" for column in ("is_changed", "was", "now")
        ]
        affected_facts = affected_facts.join(
            diff.selectExpr(join_key, *columns), join_key
        )
        old_attributes[f"{prefix}_was"] = expr(
            f"if({prefix}_is_changed, {prefix}_was, {prefix}_now)"
        )
    was_reported = "is_old AND customers_was IS NOT NULL AND products_was IS NOT NULL"
    unpivot_expr = f"""stack(2,
        'update_before', if(is_old, customers_was, NULL), products_was,
        if({was_reported}, 'update_after', 'insert'), customers_now, products_now
    ) AS (change_type, customer, product)"""
    return (
        affected_facts.withColumns(old_attributes)
        .selectExpr(*facts.columns, unpivot_expr)
        .filter("customer IS NOT NULL AND product IS NOT NULL")
        .select("*", "customer.*", "product.*")
        .selectExpr(*SALES_REPORT.columns, "change_type", "1L AS copies")
    )


def _filter_by_changed_keys(
    facts: DataFrame, dimension_diffs: Sequence[DataFrame]
) -> DataFrame:
    flagged_facts = facts
    for entity, diff in zip(DIMENSIONS, dimension_diffs, strict=True):
        changed_rows = diff.filter("is_changed")
        changed_keys = changed_rows.selectExpr(
            entity.surrogate_key, f"true AS {entity.folder}_changed"
        )
        flagged_facts = flagged_facts.join(
            materialize(changed_keys), entity.surrogate_key, "left"
        )
    return flagged_facts.filter("customers_changed OR products_changed").select(
        *facts.columns
    )


def _version_label(versions: Sequence[int]) -> str:
    return "_".join(["star", *map(str, versions)])

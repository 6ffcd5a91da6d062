"""Keep the raw layer small by archiving old rows that are not needed for a rebuild."""

import uuid
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull

from ordermill.entities import ENTITIES, Entity
from ordermill.functions.times import (
    truncate_to_day,
    truncate_to_month,
    timestamp_literal,
)
from ordermill.operators.staging import latest_per_id
from ordermill.operators.validation import VALID, classify, has_verdict
from ordermill.schemas import LINEAGE, TEXT, Partition
from ordermill.sources.scratch import materialized
from ordermill.sources.warehouse import Warehouse

# One archive table per feed, holding raw rows and their validation verdicts.
ARCHIVES = {
    entity: replace(
        entity.raw,
        layer="archive",
        name=f"{entity.folder}_archive",
        columns={**entity.raw.columns, "verdict": TEXT},
        partition=Partition.by_month("load_month", "load_timestamp"),
    )
    for entity in ENTITIES
}


def archive_raw_rows(warehouse: Warehouse, entity: Entity, cutoff: datetime) -> None:
    """Archive raw rows ingested before the cutoff, except the latest valid row for each ID.

    Batch loads and streams do not read the archive, so let them catch up to the cutoff first. The
    archive is written before the raw table, with the same commit label. If the job fails between
    the two writes, the next run first removes the already archived rows from the raw table.
    """
    raw = warehouse.existing(entity.raw)
    archive = warehouse.table(ARCHIVES[entity])
    for commit in archive.appends_ahead_of(raw):
        version = raw.version()
        archived = archive.written_by([commit]).drop("verdict")
        raw.replace(raw.read().exceptAll(archived), commit.label, based_on=version)

    version, raw_rows = raw.version(), raw.read()
    is_before_cutoff = col("load_timestamp") < timestamp_literal(cutoff)
    latest = latest_per_id(
        classify(raw_rows, entity).filter(has_verdict(VALID)), entity
    )
    with materialized(
        latest.filter(is_before_cutoff).select("original.*", *LINEAGE)
    ) as retained:
        if retained.count() == raw_rows.filter(is_before_cutoff).count():
            return
        label = f"archive-{uuid.uuid4().hex}"
        to_archive = classify(
            raw_rows.filter(is_before_cutoff).exceptAll(retained), entity
        )
        archive.append(to_archive.select("original.*", *LINEAGE, "verdict"), label)
        raw.replace(
            raw_rows.filter(~is_before_cutoff).unionByName(retained),
            label,
            based_on=version,
        )


def archive_balance(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Count retained raw rows and archived rows (superseded or invalid) per load month."""
    raw = warehouse.read(entity.raw)
    archived = warehouse.read(ARCHIVES[entity])
    return (
        raw.unionByName(archived, allowMissingColumns=True)
        .groupBy(
            truncate_to_month(truncate_to_day("load_timestamp")).alias("load_month")
        )
        .agg(
            count_if(isnull("verdict")).alias("rows_kept"),
            count_if(has_verdict(VALID)).alias("superseded_rows"),
            count_if(~has_verdict(VALID)).alias("invalid_rows"),
        )
    )

"""The files that are delivered but not landed, which show a halted ingest while it is halted."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    min_by,
    regexp_replace,
    when,
)

from ordermill.functions.times import seconds_between, timestamp_literal
from ordermill.sources.csv_feed import (
    make_file_name_resolver,
    resolve_file_paths,
    list_files,
    read_records,
    well_formed_rows,
)
from ordermill.sources.scratch import materialize
from ordermill.streaming.ingest import FileIngest


def ingest_backlog(ingest: FileIngest, now: datetime) -> DataFrame:
    """List each feed file with its status (``landed`` or ``pending``), row count and wait time.

    A file is pending if the next ingest run would process it; only pending files are opened.
    Arrival times come from ``ingest.arrivals`` if set, otherwise from file modification times.
    This check is read-only.
    """
    spark = ingest.warehouse.spark
    resolve_name = make_file_name_resolver(ingest.warehouse.spark, ingest.folder)
    file_name_udf = arrow_udf(
        lambda uris: pa.array(map(resolve_name, uris.to_pylist()), "string"), "string"
    )
    # Strip the scheme and host, which can differ between URIs for the same file.
    path = regexp_replace("uri", r"\A[^/]*:(//[^/]*)?", "").alias("path")
    ingested_paths = (
        ingest.taken_files().select(path, lit(True).alias("is_taken")).distinct()
    )
    modified_at_utc = (
        "TIMESTAMP_NTZ '1970-01-01' + (modified_at - timestamp_seconds(0))"
    )
    file_parts = materialize(
        list_files(spark.read, ingest.folder)
        .select("*", path, file_name_udf("uri").alias("file_name"))
        .join(ingested_paths, "path", "left")
    )
    files = file_parts.groupBy("file_name").agg(
        F.min("uri").alias("first_part"),
        min_by("is_taken", "uri").isNotNull().alias("has_landed"),
        expr(f"max({modified_at_utc}) AS load_timestamp"),
    )
    if ingest.arrivals is not None:
        files = files.drop("load_timestamp").join(ingest.arrivals, "file_name", "left")

    rows = ingest.warehouse.read(ingest.entity.raw).selectExpr(
        "file_name", "true AS has_landed"
    )
    # Safe to collect: this is a subset of the file listing Spark already holds on the driver.
    if pending_uris := [
        row.first_part for row in files.filter("NOT has_landed").collect()
    ]:
        pending_paths = resolve_file_paths(spark, pending_uris)
        records = read_records(
            spark, ingest.folder, ingest.csv_format, only=pending_paths
        )
        pending_rows = well_formed_rows(records, ingest.entity, ingest.csv_format)
        rows = rows.union(pending_rows.selectExpr("file_name", "false"))
    files_with_counts = files.join(
        rows.groupBy(*rows.columns).count(), rows.columns, "left"
    ).fillna(0)
    return files_with_counts.withColumn("now", timestamp_literal(now)).select(
        lit(ingest.entity.folder).alias("folder"),
        "file_name",
        col("load_timestamp").alias("arrived_at"),
        expr("if(has_landed, 'landed', 'pending') AS status"),
        expr("if(has_landed, count, 0) AS landed_rows"),
        expr("if(has_landed, 0, count) AS pending_rows"),
        when(~col("has_landed"), seconds_between("load_timestamp", "now")).alias(
            "waiting_seconds"
        ),
    )

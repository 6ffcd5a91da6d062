"""Monthly extracts in RFC 4180 CSV, for tools that cannot read Parquet.

Each month is published at ``order_month=<first day>``. Re-exporting a month archives the previous
extract under ``_exports/<export>/replaced``, so earlier deliveries can be audited.
All strings round-trip, except that CSV cannot distinguish null from an empty string.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.times import truncate_to_month, utc_now
from ordermill.schemas import TableSpec
from ordermill.sources.files import Files

_MONTH_COLUMN = "order_month"
_DIALECT = {"header": True, "encoding": "UTF-8", "escape": '"', "lineSep": "\n"}

# Multiline CSV files are not splittable, so each must be small enough for a single task.
_ROWS_PER_FILE = 500_000


def write_extracts(df: DataFrame, folder: str) -> None:
    """Write all months in ``df``, then publish them. Other months are left unchanged."""
    export_dir = f"{folder}/_exports/{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    # Rebalancing coalesces a small month into one file and splits a large one across tasks.
    monthly_df = df.withColumn(_MONTH_COLUMN, truncate_to_month("order_date")).hint(
        "rebalance", _MONTH_COLUMN
    )
    monthly_df.write.partitionBy(_MONTH_COLUMN).option(
        "maxRecordsPerFile", _ROWS_PER_FILE
    ).csv(
        export_dir,
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_DIALECT,
    )
    fs = Files(df.sparkSession, folder)
    fs.make_folder(f"{export_dir}/replaced")
    for partition in [
        name for name in fs.names(export_dir) if name.startswith(f"{_MONTH_COLUMN}=")
    ]:
        if fs.exists(f"{folder}/{partition}"):
            fs.move(f"{folder}/{partition}", f"{export_dir}/replaced/{partition}")
        fs.move(f"{export_dir}/{partition}", f"{folder}/{partition}")


def read_extracts(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read the current extracts, failing on any record that does not match the schema."""
    df = spark.read.schema(spec.ddl).csv(
        folder, multiLine=True, mode="FAILFAST", **_DIALECT
    )
    return df.select(*spec.columns).fillna("")

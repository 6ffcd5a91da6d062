"""Detect customer accounts that likely belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lower

from ordermill.operators.graph import connected_components
from ordermill.operators.joins import skew_safe_join
from ordermill.operators.near_duplicates import one_edit_links
from ordermill.sources.scratch import materialize


def duplicate_customer_groups(customers: DataFrame) -> DataFrame:
    """Return customers in duplicate groups, using the minimum customer id as the group id.

    Two accounts match if they share a region and their names have a case-insensitive edit distance
    of at most 1. A group is a connected component of two or more matching accounts.
    """
    accounts = customers.withColumn("name", lower("customer_name"))
    # Deduplicate by region and name so that each name is matched only once.
    names = materialize(
        accounts.groupBy("region", "name").agg(
            F.min("customer_key").alias("node"),
            F.min("customer_id").alias("least_id"),
            count("*").alias("accounts"),
        )
    )
    components = connected_components(
        one_edit_links(names, "node", "name", within=["region"])
    )
    duplicate_names = materialize(
        names.join(components, "node", "left")
        .filter("component IS NOT NULL OR accounts > 1")
        .withColumn("component", coalesce("component", "node"))
    )
    groups = duplicate_names.groupBy("component").agg(
        F.min("least_id").alias("group_id"), F.sum("accounts").alias("group_size")
    )
    return accounts.join(
        skew_safe_join(duplicate_names, groups, "component"), ["region", "name"]
    ).select("customer_id", "customer_name", "region", "group_id", "group_size")

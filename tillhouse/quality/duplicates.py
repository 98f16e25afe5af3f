"""Entity resolution: find the customer ids that belong to the same customer."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import component_roots
from tillhouse.operators.lookup import lookup
from tillhouse.plans.staging import trim_lines
from tillhouse.sources.scratch import ScratchDir, materialize_result


def cluster_duplicate_customers(landing: DataFrame) -> DataFrame:
    """Return (customer_id, cluster_id, cluster_size) for every landed customer.

    Ids with the same name (ignoring ASCII case) and postal code are linked. Clusters are the
    connected components of these links, and cluster_id is the lowest customer id in each.
    """
    with ScratchDir(landing.sparkSession) as scratch:
        return materialize_result(_build_clusters(landing, scratch))


def _build_clusters(landing: DataFrame, scratch: ScratchDir) -> DataFrame:
    customers = scratch.keep(
        trim_lines(landing)
        .select("customer_id", "customer_name", "postal_code")
        .dropna(subset="customer_id")
        .distinct()
        .withColumn(
            "customer_name",
            F.translate("customer_name", ascii_uppercase, ascii_lowercase),
        )
    )
    # Link each id only to the lowest id with the same match key to avoid generating all pairs.
    match_key = ["customer_name", "postal_code"]
    matchable = customers.filter("customer_name != '' AND postal_code != ''")
    min_ids = matchable.groupBy(*match_key).agg(F.min("customer_id").alias("lowest"))
    edges = lookup(matchable, min_ids, match_key).select("customer_id", "lowest")

    roots = component_roots(edges, scratch).toDF("customer_id", "cluster_id")
    cluster_sizes = roots.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    clustered = (
        customers.select("customer_id")
        .distinct()
        .join(roots, "customer_id", "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "customer_id"))
    )
    with_sizes = lookup(
        clustered, cluster_sizes, ["cluster_id"], "left", skewed_like=roots
    )
    return with_sizes.fillna({"cluster_size": 1}).select(
        "customer_id", "cluster_id", "cluster_size"
    )

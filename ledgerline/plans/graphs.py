"""Graph jobs: customer identity clusters and product co-purchase groups.

Both reduce their data to few links before they look for connected components: a
customer record is linked with the first record of its e-mail and of its phone, a
product with its closest partner.  So a key with very many members costs one link
for each, never one for each pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.components import connected_components
from ledgerline.plans.analytics import product_pairs
from ledgerline.schemas import UNKNOWN_KEY
from ledgerline.sources.workspace import materialize


def identity_links(users_raw: DataFrame) -> DataFrame:
    """``(id, key)`` edges: a record's normalised e-mail and its phone, when present."""
    email = F.lower(F.btrim(F.col("email"), F.lit(" \t\n\v\f\r")))
    emails = users_raw.select("id", F.concat(F.lit("e:"), email).alias("key")).where(email.isNotNull() & (email != ""))
    phones = users_raw.select("id", F.concat(F.lit("p:"), F.col("phone")).alias("key")).where(
        F.col("phone").isNotNull() & (F.col("phone") != "")
    )
    return emails.unionByName(phones).distinct()


def customer_identity_clusters(users_raw: DataFrame) -> DataFrame:
    """Connected components of customer records linked by id, e-mail or phone, however long the chain of links.

    All ids of an e-mail or phone are linked with the smallest of them, so a key
    with very many records costs one link each.  A cluster is named by its smallest id.
    """
    ids = users_raw.select("id").where(F.col("id").isNotNull()).distinct()
    keys = identity_links(users_raw).where(F.col("id").isNotNull())
    first = keys.groupBy("key").agg(F.min("id").alias("first_id"))
    components = connected_components(keys.join(first, "key"), "id", "first_id")
    labels = materialize(
        ids.join(components, ids["id"] == components["node"], "left").select("id", F.coalesce("component", "id").alias("label")),
        "identity-clusters",
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("customer_id"), F.col("label").alias("cluster_id"), "cluster_size"
    )


def product_co_purchase_groups(fact: DataFrame, min_together: int = 2) -> DataFrame:
    """Groups of known products that are often bought in the same invoice.

    Each product is linked with its closest partner: the one that shares the largest
    part of their invoices, and at least ``min_together`` of them.  Groups are the
    components of these links.  Popular products are in many invoices without the
    other product, so they do not draw everything into one group.  Returns ``product_id``,
    ``group_id`` (the smallest product id of the group), ``group_size`` and ``invoices``,
    the number of invoices in which the product was sold.
    """
    sold = fact.where((F.col("product_id") != UNKNOWN_KEY) & ~F.col("is_return"))
    invoices = sold.groupBy("product_id").agg(F.count_distinct("invoiceno").alias("invoices"))
    closest = (
        product_pairs(fact)
        .where(F.col("together") >= min_together)
        .groupBy("product_id")
        .agg(F.max(F.struct("similarity", (-F.col("related_id")).alias("order"), "related_id")).alias("closest"))
    )
    components = connected_components(closest.select("product_id", "closest.related_id"), "product_id", "related_id")
    labels = materialize(
        invoices.join(components, invoices["product_id"] == components["node"], "left").select(
            "product_id", F.coalesce("component", "product_id").alias("group_id"), "invoices"
        ),
        "product-groups",
    )
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select("product_id", "group_id", "group_size", "invoices")

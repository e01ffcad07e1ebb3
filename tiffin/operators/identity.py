"""Customer records that belong to the same person.

Two customers are linked when they share an email key or a phone key.  The
identities are the connected components of that relation.  Components are
found without forming pairs: each key links its customers to the key's least
customer id (a star), and labels (least reachable id) are propagated over
those edges until no label changes.  Each round is a join and an aggregation;
lineage is cut with ``checkpoint()`` into the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.text import email_key, phone_key
from tiffin.operators.components import connected_components


def contact_keys(customers: DataFrame) -> DataFrame:
    """(customer_id, kind, key) for every usable email and phone key, from one scan."""
    keys = F.array(
        F.struct(F.lit("email").alias("kind"), email_key("customer_email").alias("key")),
        F.struct(F.lit("phone").alias("kind"), phone_key("customer_phone").alias("key")),
    )
    return (
        customers.select("customer_id", F.inline(keys))
        .where(F.col("key").isNotNull())
        .distinct()
    )


def duplicate_contacts(customers: DataFrame, slice_rows: int = 1000) -> DataFrame:
    """Pairs of customers sharing an email or phone key, with what they share.

    The answer is a list of pairs, so its size is the sum over keys of the
    squared number of customers sharing the key; it is only formed for keys
    held by at least two customers.  A key held by many customers would put
    all of its pairs into one task, so each key's members are cut into
    slices (about ``slice_rows`` members each) and
    every pair of slices is joined in its own task: a key of n members is
    spread over (n / slice_rows)² tasks instead of one.
    """
    keys = contact_keys(customers)
    shared = (
        keys.groupBy("kind", "key")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
        .select("kind", "key", F.ceil(F.col("_n") / slice_rows).cast("int").alias("_slices"))
    )
    members = keys.join(shared, ["kind", "key"]).withColumn(
        "_slice", F.pmod(F.xxhash64("customer_id"), F.col("_slices")).cast("int")
    )
    other_slice = F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
    a = members.select(
        "kind", "key", F.col("_slice").alias("_sa"), other_slice.alias("_sb"), F.col("customer_id").alias("customer_id_a")
    )
    b = members.select(
        "kind", "key", other_slice.alias("_sa"), F.col("_slice").alias("_sb"), F.col("customer_id").alias("customer_id_b")
    )
    pairs = a.join(b, ["kind", "key", "_sa", "_sb"]).where(F.col("customer_id_a") < F.col("customer_id_b"))
    per_pair = pairs.groupBy("customer_id_a", "customer_id_b").agg(
        F.max(F.col("kind") == "email").alias("_email"), F.max(F.col("kind") == "phone").alias("_phone")
    )
    match = F.when(F.col("_email") & F.col("_phone"), "both").when(F.col("_email"), "email").otherwise("phone")
    return per_pair.select("customer_id_a", "customer_id_b", match.alias("match"))


def star_edges(keys: DataFrame) -> DataFrame:
    """Edges linking each key's customers to the key's least customer."""
    hub = keys.groupBy("kind", "key").agg(F.min("customer_id").alias("hub"))
    spokes = keys.join(hub, ["kind", "key"]).where(F.col("customer_id") != F.col("hub"))
    return spokes.select(F.col("customer_id").alias("src"), F.col("hub").alias("dst")).distinct()


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Customers in identities of two or more records, with the identity's least id and size."""
    edges = star_edges(contact_keys(customers))
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        labels.join(sizes, "label")
        .where(F.col("cluster_size") >= 2)
        .select(F.col("node").alias("customer_id"), F.col("label").alias("cluster_id"), "cluster_size")
    )

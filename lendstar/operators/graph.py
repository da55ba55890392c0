"""Connected components of large graphs, and groups of linked customer accounts.

Customers are linked when they share a link key (a phone number, or a
case-insensitive name within a city).  Pairing every two members of a key
would be quadratic in a popular key, so each member is linked to the smallest
member of the key only, which connects the same customers.

Components come from alternating star steps: every node hands its larger
neighbours, then its smaller ones, to the smallest neighbour it knows.  Each
pair of steps about halves the distance to a component's smallest member, so
a chain of thousands of links settles in a handful of rounds.  Each step is a
grouped ``min`` (combined before the shuffle) and a join on the node, which
adaptive execution splits for nodes with very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendstar.sources.workspace import ensure_checkpoint_dir


def link_keys(customers: DataFrame) -> DataFrame:
    """(customer_id, link_key) for every attribute value that can link two customers."""
    phone = customers.where(F.col("phone_number").isNotNull()).select(
        "customer_id", F.concat(F.lit("phone:"), F.col("phone_number")).alias("link_key"))
    name = customers.where(F.col("full_name").isNotNull()).select(
        "customer_id",
        F.concat(F.lit("name:"), F.lower("full_name"), F.lit("\u0000city:"),
                 F.coalesce(F.col("city"), F.lit("\u0000"))).alias("link_key"))
    return phone.unionByName(name).distinct()


def star_links(members: DataFrame, node: str, key: str) -> DataFrame:
    """Links (a, b) from each member of a key to the key's smallest member."""
    hubs = members.groupBy(key).agg(F.min(node).alias("b"))
    return (members.join(hubs, key).where(F.col(node) != F.col("b"))
            .select(F.col(node).alias("a"), "b").distinct())


def _hand_over(links: DataFrame, larger: bool) -> DataFrame:
    """One star step: each node's larger (or smaller) neighbours get the node's smallest neighbour."""
    if larger:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    hubs = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("hub"))
    joined = both.join(hubs, "a")
    if larger:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("hub").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("hub").alias("b")).unionByName(
            hubs.select("a", F.col("hub").alias("b")))
    return moved.where(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; the component is its smallest member.

    ``links`` has columns (a, b), in either order and with repeats; NULLs and
    links of a node to itself are ignored.  The state of each round is
    checkpointed to the shared folder, so a lost executor does not restart
    the search and plans stay short.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = (links.where(F.col("a") != F.col("b")).select("a", "b").distinct().checkpoint(eager=True))
    before = None
    while True:
        links = _hand_over(_hand_over(links, larger=True), larger=False).checkpoint(eager=True)
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")),
                        F.sum(F.xxhash64("b", "a") % 1_000_003)).first()
        if now == before:
            break
        before = now
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))


def linked_customer_groups(customers: DataFrame) -> DataFrame:
    """Customers in a group of two or more linked accounts, with group id and size."""
    labels = components(star_links(link_keys(customers), "customer_id", "link_key"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("customer_id"), F.col("component").alias("group_id"), "group_size")

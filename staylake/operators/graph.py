"""Connected components of large graphs held as edge tables.

Every node takes its least smaller neighbour as parent, the parent chains are
then followed to their ends in doubling steps (each step halves what is left of
a chain), and the edges between the groups so found go through the same again.
The number of jobs therefore grows with the logarithm of the longest chain, not
with its length. Every step's result is checkpointed to the shared checkpoint
folder, so lineage stays short and a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.sources.tables import ensure_checkpoint_dir


def chain_ends(parents: DataFrame) -> DataFrame:
    """(node, parent) with every parent replaced by the end of its chain. Chains must not
    close to a ring."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        step = parents.join(above, "parent", "left").select(
            "node", F.coalesce("above", "parent").alias("parent"), F.col("above").isNotNull().alias("moved")).checkpoint()
        parents = step.select("node", "parent")
        if step.where("moved").isEmpty():
            return parents


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of an edge between two different nodes; the
    component is the least node that can be reached. Edges with a NULL end are left out."""
    ensure_checkpoint_dir(edges.sparkSession)
    ends = F.greatest(left, right).alias("high"), F.least(left, right).alias("low")
    links = edges.where(F.col(left) != F.col(right)).select(*ends).distinct().checkpoint()
    nodes = links.select(F.col("high").alias("node")).union(links.select("low")).distinct()
    labels = nodes.withColumn("component", F.col("node"))
    while not links.isEmpty():
        parents = chain_ends(links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("parent")))
        labels = labels.join(parents.toDF("component", "_to"), "component", "left").select(
            "node", F.coalesce("_to", "component").alias("component")).checkpoint()
        for end in ("high", "low"):
            links = links.join(parents.toDF(end, "_to"), end, "left").withColumn(
                end, F.coalesce("_to", end)).drop("_to")
        links = links.where("high != low").select(
            F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")).distinct().checkpoint()
    return labels


def bipartite_components(edges: DataFrame, node: str, item: str, nodes: DataFrame | None = None) -> DataFrame:
    """(node, component) for nodes linked through shared items; the component is the
    least node id reachable. ``nodes`` may add nodes that have no items.

    Each item links its nodes to its least one, so an item shared by very many
    nodes gives one edge per node.
    """
    pairs = edges.where(F.col(node).isNotNull() & F.col(item).isNotNull()).select(node, item).distinct()
    least = pairs.groupBy(item).agg(F.min(node).alias("_least"), F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    labels = connected_components(pairs.join(least, item), node, "_least").withColumnRenamed("node", node)
    nodes = (pairs if nodes is None else nodes).select(node).where(F.col(node).isNotNull()).distinct()
    return nodes.join(labels, node, "left").select(node, F.coalesce("component", F.col(node)).alias("component"))


def component_summary(edges: DataFrame, node: str, item: str, nodes: DataFrame | None = None) -> DataFrame:
    """Per node: its component, the component's node count and distinct items
    (0 for a component without items)."""
    comp = bipartite_components(edges, node, item, nodes)
    pairs = edges.where(F.col(node).isNotNull() & F.col(item).isNotNull()).select(node, item).distinct()
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_nodes"))
    items = pairs.join(comp, node).groupBy("component").agg(F.count_distinct(item).alias("group_items"))
    return comp.join(sizes, "component").join(items, "component", "left").select(
        node, "component", "group_nodes", F.coalesce("group_items", F.lit(0)).alias("group_items"))

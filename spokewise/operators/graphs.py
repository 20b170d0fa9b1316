"""Iterative graph algorithms: chain resolution and connected components.

In both, the iteration count grows with the logarithm of the longest path. Each iteration is
materialized, so losing an executor costs at most one iteration, and is deleted after the next.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least, lit, when

from spokewise.functions.names import col
from spokewise.operators.joins import left_join
from spokewise.storage.scratch import materialize, replace


def resolve_chains(edges: DataFrame, source: str, target: str) -> DataFrame:
    """Resolve each source to its terminal node, which has a self-loop or no outgoing edge.

    Expects one edge per distinct ``source``. Returns ``source``, the final ``target``, the number
    of ``hops`` excluding self-loops, and ``circular``. Nodes that are on a cycle, or lead into one,
    have null for target and hops.
    """
    is_self_loop = col(source) == col(target)
    chains = materialize(
        edges.select(
            col(source).alias("start"),
            col(target).alias("end"),
            (~is_self_loop).cast("long").alias("hops"),
            is_self_loop.alias("ended"),
        )
    )
    # Each iteration resolves the shortest remaining acyclic chain, so stop if there is no progress.
    prev_unresolved = None
    num_unresolved = chains.filter("not ended").count()
    while num_unresolved not in (0, prev_unresolved):
        chains = replace(chains, _jump_pointers(chains))
        prev_unresolved = num_unresolved
        num_unresolved = chains.filter("not ended").count()
    return chains.select(
        col("start").alias(source),
        when(col("ended"), col("end")).alias(target),
        when(col("ended"), col("hops")).alias("hops"),
        (~col("ended")).alias("circular"),
    )


def _jump_pointers(chains: DataFrame) -> DataFrame:
    """Extend each unresolved chain with the chain that starts at its end node."""
    unresolved = chains.filter("not ended")
    successors = chains.toDF("next_start", "next_end", "next_hops", "next_ended")
    joined = left_join(
        unresolved, successors, {"end": "next_start"}, hot_keys_in=unresolved
    )
    extended = joined.select(
        "start",
        coalesce("next_end", "end").alias("end"),
        (col("hops") + coalesce("next_hops", lit(0))).alias("hops"),
        coalesce("next_ended", lit(True)).alias("ended"),
    )
    return chains.filter("ended").unionByName(extended)


def connected_components(df: DataFrame, source: str, target: str) -> DataFrame:
    """Return (node, root) for each non-root node, where root is its component's smallest node.

    This is the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The edge count never exceeds that of the input.
    """
    endpoints = (col(source), col(target))
    oriented = df.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    edges = materialize(oriented.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = replace(edges, _large_star(edges))
        edges = replace(edges, _small_star(edges))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = left_join(
        edges, _min_neighbours(edges), {"root": "node"}, hot_keys_in=edges
    )
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = left_join(edges, _min_neighbours(edges), ["node"], hot_keys_in=edges)
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(node.alias("node"), col("lowest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "value")
    degrees = endpoints.groupBy("value").agg(
        count("*").alias("links"), F.min("role").alias("role")
    )
    return degrees.filter("role = 'node' and links > 1").isEmpty()

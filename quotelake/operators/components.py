"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations is polylogarithmic in component size, and the edge count never grows. The
edges of a large component are skewed towards a few nodes, so both steps salt their joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.salting import salted_join
from quotelake.sources.scratch import materialize


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each node of a two-column edge list to the minimum node in its component.

    Returns ``(node, root)``, with no row for the roots themselves. Self-loops, duplicate edges and
    edges with a null endpoint are ignored.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges = materialize(edges.filter(F.col("node") != F.col("root")).distinct())
    while True:
        has_chains, has_forks = _detect_chains_and_forks(edges)
        if not (has_chains or has_forks):
            return edges
        if has_chains:
            edges = materialize(_large_star(edges).distinct())
        if has_forks:
            edges = materialize(_small_star(edges).distinct())


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's minimum root, if the target has one."""
    next_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined = salted_join(edges, next_roots, ["root"], "left", spread="node")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other roots to its minimum root."""
    joined = salted_join(edges, _min_root_per_node(edges), ["node"], spread="root")
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(node.alias("node"), F.col("least").alias("root"))


def _detect_chains_and_forks(edges: DataFrame) -> tuple[bool, bool]:
    """Return whether any root has an outgoing edge, and whether any node has multiple roots."""
    outgoing = edges.select(
        "node", F.lit(1).alias("roots"), F.lit(False).alias("is_root")
    )
    incoming = edges.select("root", F.lit(0), F.lit(True))
    is_chained = F.max("is_root") & (F.sum("roots") > 0)
    is_forked = F.sum("roots") > 1
    by_node = outgoing.union(incoming).groupBy("node")
    node_flags = by_node.agg(is_chained.alias("chained"), is_forked.alias("forked"))
    return tuple(
        node_flags.agg(F.count_if("chained") > 0, F.count_if("forked") > 0).first()
    )

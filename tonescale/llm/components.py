"""Connected components of a graph stored as an edge list DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from tonescale.llm.runtime import stored


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Return `(node, label)` for each node in the edges `(a, b)`. The label is a node of its component.

    Each iteration assigns random priorities and contracts every node into the top-priority node within two hops
    (Łącki, Mirrokni and Włodarczyk, "Connected components at scale via local contractions", 2018). A star
    takes one iteration, and any graph a logarithmic number. High-degree nodes only pass through partial
    aggregations and joins of materialized tables, which Spark splits when skewed. Nodes whose only edge is a
    self-loop are omitted.
    """
    canonical_edges = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    edges = stored(canonical_edges.distinct(), "edges")
    if edges.isEmpty():
        return edges.toDF("node", "label")
    neighbors = edges.selectExpr(
        "explode(array(a, b)) AS node", "explode(array(a, b)) AS label"
    )
    min_hash_label = min_by("label", xxhash64("label", lit(seed))).alias("label")
    one_hop = stored(neighbors.groupBy("node").agg(min_hash_label), "one-hop")
    two_hops = stored(
        relabel(neighbors, "label", one_hop).groupBy("node").agg(min_hash_label),
        "two-hops",
    )
    contracted = relabel(relabel(edges, "a", two_hops), "b", two_hops)
    return relabel(two_hops, "label", connected_components(contracted, seed + 1))


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their labels. Nodes missing from `labels` are left unchanged."""
    joined = df.join(labels.toDF(column, "new_label"), column, "left")
    return joined.withColumn(column, coalesce("new_label", column)).select(df.columns)

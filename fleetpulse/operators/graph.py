"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.joins import skew_safe_join
from fleetpulse.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated node with its `component`, identified by a representative node.

    `edges` has the columns `node` and `other`. In each iteration every node merges into the node with
    the lowest hash among itself and its neighbours. The hash is reseeded per iteration, so any graph,
    even one long chain, shrinks by a constant factor each time, as does the cost of an iteration.
    """
    mappings = []
    edges = materialize(_simplify_edges(edges), "edges")
    while not edges.isEmpty():
        mappings.append(
            materialize(_choose_merge_targets(edges, seed=len(mappings)), "merges")
        )
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "node", mappings[-1]), "other", mappings[-1]
        )
        edges = materialize(_simplify_edges(contracted), "edges")

    labels = edges.selectExpr("node", "other AS component")
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, "component", labels)
    return materialize(labels, "components")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate undirected edges."""
    ordered = edges.selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    return ordered.filter("node != other").distinct()


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    ranked = (
        f"struct(xxhash64({seed}, {endpoint}) AS rank, {endpoint} AS id)"
        for endpoint in ("node", "other")
    )
    return (
        edges.selectExpr(
            f"least({', '.join(ranked)}) AS best", "explode(array(node, other)) AS end"
        )
        .groupBy(F.col("end").alias("node"))
        .agg(F.min("best")["id"].alias("component"))
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.selectExpr(f"node AS {column}", "component AS _label")
    joined = skew_safe_join(df, lookup, [column], "left")
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")

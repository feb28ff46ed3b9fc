"""Connected components by iterative graph contraction.

The method is the local contraction of Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via
Local Contractions" (2018).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.operators.skew import skew_aware_join
from riskweave.storage.workspace import StagedData, stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another in the two-column ``edge_list``.

    The component id is an arbitrary member node. Each iteration maps every node to the lowest-ranked node
    among itself and its neighbours. Ranks are pseudo-random, so each iteration shrinks the graph by a
    constant factor and even a long chain converges in O(log n) iterations.
    """
    edges = _deduplicate_edges(edge_list.toDF("one", "other"))
    mappings: list[StagedData] = []
    while edges.count or not mappings:
        mapping = stage(_find_min_neighbours(edges.rows, seed=len(mappings)))
        mappings.append(mapping)
        relabelled_df = skew_aware_join(
            edges.rows, mapping.renamed("one", "new_one"), "one"
        ).drop("one")
        relabelled_df = skew_aware_join(
            relabelled_df, mapping.renamed("other", "new_other"), "other"
        )
        edges = _deduplicate_edges(
            relabelled_df.select("new_one", "new_other").toDF("one", "other")
        )

    # Propagate labels from the last (smallest) mapping back to the first, so each node is processed only once.
    labels = mappings.pop().rows.toDF("node", "component")
    for mapping in reversed(mappings):
        joined_df = skew_aware_join(
            mapping.rows, labels.withColumnRenamed("node", "joins"), "joins", how="left"
        )
        labels = joined_df.select(
            "node", F.coalesce("component", "joins").alias("component")
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> StagedData:
    non_loop_edges = edges.filter(F.col("one") != F.col("other"))
    sorted_endpoints = [
        F.least("one", "other").alias("one"),
        F.greatest("one", "other").alias("other"),
    ]
    return stage(non_loop_edges.select(*sorted_endpoints).distinct())


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    ranked_nodes = [
        F.struct(
            F.xxhash64(F.lit(seed), column).alias("rank"), F.col(column).alias("node")
        )
        for column in edges.columns
    ]
    return (
        edges.select(
            F.explode(F.array(*edges.columns)).alias("node"),
            F.least(*ranked_nodes).alias("lower_end"),
        )
        .groupBy("node")
        .agg(F.min("lower_end")["node"].alias("joins"))
    )

"""Graph views of the bought-together pairs: product communities and
product centrality.

Both are iterative DataFrame jobs over the edge list.  Each iteration is a
join of edges with the current vertex values and an aggregation; the vertex
table is checkpointed to shared storage every few iterations so lineage stays
short and a lost executor recomputes at most a few steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import reliable_checkpoint

#: PageRank damping factor and convergence tolerance (L1 change of ranks).
DAMPING = 0.85
TOLERANCE = 1e-10
CHECK_EVERY = 10
#: Vertex tables up to this many rows are broadcast to the edge partitions
#: (about 100 bytes a row); larger ones are joined by shuffling.
BROADCAST_VERTICES = 2_000_000


def _vertex_side(df: DataFrame, vertices: int) -> DataFrame:
    return F.broadcast(df) if vertices <= BROADCAST_VERTICES else df


def _to_edges(values: DataFrame, vertices: int, partitions: int) -> DataFrame:
    """A per-vertex table as the edge join needs it: broadcast when small,
    else hash-partitioned on the vertex like the edges on their source, so
    each step moves only the vertex table and never the edges."""
    if vertices <= BROADCAST_VERTICES:
        return F.broadcast(values)
    return values.repartition(partitions, "v")


def _cached_edges(edges: DataFrame, vertices: int, partitions: int) -> DataFrame:
    """The edges cached for the steps; partitioned on the source once when
    the vertex table is joined by shuffling."""
    if vertices > BROADCAST_VERTICES:
        edges = edges.repartition(partitions, "src")
    return edges.persist()


def product_communities(pairs: DataFrame) -> DataFrame:
    """Connected components of the pair graph, each labelled by its smallest
    stock code, with the component's size.

    Labels start as the vertex itself and repeatedly take the smallest label
    among the vertex and its neighbours until none changes.
    """
    edges = pairs.select(F.col("product_bought").alias("src"), F.col("bought_with").alias("dst")).distinct()
    edges = reliable_checkpoint(edges)
    labels = reliable_checkpoint(
        edges.select(F.col("src").alias("v")).union(edges.select(F.col("dst").alias("v"))).distinct()
        .withColumn("label", F.col("v"))
    )
    n = labels.count()
    partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = _cached_edges(edges, n, partitions)
    while True:
        side = _to_edges(labels, n, partitions)
        offered = edges.join(side, edges["src"] == side["v"]).select(F.col("dst").alias("v"), "label")
        updated = labels.unionByName(offered).groupBy("v").agg(F.min("label").alias("label"))
        updated = reliable_checkpoint(updated)
        changed = updated.join(labels.withColumnRenamed("label", "_old"), "v").filter(
            F.col("label") != F.col("_old")
        )
        labels = updated
        if changed.isEmpty():
            break
    edges.unpersist()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("community_size"))
    return labels.join(sizes, "label").select(
        F.col("v").alias("stock_code"), F.col("label").alias("community"), "community_size"
    )


def _log_progress(step: int, delta) -> None:
    import logging

    logging.getLogger(__name__).debug("pagerank step %d: L1 change %s", step, delta)


def product_rank(
    pairs: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE, max_iterations: int = 500
) -> DataFrame:
    """Weighted PageRank of the directed pair graph (edge a -> b weighted by
    the pair count), by power iteration to an L1 change below ``tolerance``.
    ``rank_order`` is 1 for the highest rank, ties by stock code."""
    edges = reliable_checkpoint(
        pairs.select(
            F.col("product_bought").alias("src"),
            F.col("bought_with").alias("dst"),
            F.col("bought_together_frequency").cast("double").alias("n"),
        )
    )
    out_weight = reliable_checkpoint(edges.groupBy("src").agg(F.sum("n").alias("_w")))
    edges = reliable_checkpoint(
        edges.join(out_weight, "src").select("src", "dst", (F.col("n") / F.col("_w")).alias("share"))
    )
    vertices = edges.select(F.col("src").alias("v")).union(edges.select(F.col("dst").alias("v"))).distinct()
    vertices = reliable_checkpoint(vertices)
    n = vertices.count()
    partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = _cached_edges(edges, n, partitions)
    if n == 0:
        return vertices.select(
            F.col("v").alias("stock_code"), F.lit(None).cast("double").alias("rank"), F.lit(None).cast("int").alias("rank_order")
        )
    # Start from the weighted-degree distribution, the walk's stationary
    # distribution without teleports on a symmetric graph: close to the answer.
    total = out_weight.agg(F.sum("_w")).first()[0]
    ranks = reliable_checkpoint(
        vertices.join(out_weight.withColumnRenamed("src", "v"), "v", "left").select(
            "v", (F.coalesce(F.col("_w"), F.lit(0.0)) / F.lit(float(total))).alias("rank")
        )
    )
    teleport = (1.0 - damping) / n
    settled = ranks
    for i in range(1, max_iterations + 1):
        contrib = (
            edges.join(_to_edges(ranks, n, partitions), edges["src"] == ranks["v"])
            .groupBy(F.col("dst").alias("v"))
            .agg(F.sum(F.col("rank") * F.col("share")).alias("_in"))
        )
        ranks = vertices.join(_vertex_side(contrib, n), "v", "left").select(
            "v", (F.lit(teleport) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("rank")
        )
        if i % CHECK_EVERY == 0:
            ranks = reliable_checkpoint(ranks)
            # The change over the last CHECK_EVERY steps bounds the last step's.
            delta = (
                ranks.join(settled.withColumnRenamed("rank", "_old"), "v")
                .agg(F.sum(F.abs(F.col("rank") - F.col("_old"))))
                .first()[0]
            )
            settled = ranks
            _log_progress(i, delta)
            if delta is not None and delta < tolerance:
                break
    else:
        raise RuntimeError(f"the ranks still change after {max_iterations} steps")
    from tillroll.operators.ranking import global_row_number

    ordered = global_row_number(ranks, [F.col("rank").desc(), F.col("v").asc()], name="rank_order")
    edges.unpersist()
    return ordered.select(F.col("v").alias("stock_code"), "rank", F.col("rank_order").cast("int"))

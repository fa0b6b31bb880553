"""Iterative graph algorithms as DataFrame loops: connected components and PageRank.

Each iteration is a join plus an aggregate.  Lineage grows with every
iteration, so it is cut with ``DataFrame.checkpoint()`` into the shared
checkpoint folder (``spark.checkpoint.dir``) every few iterations; a lost
executor then recomputes at most those iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.config import checkpoint_root


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected ``edges (a, b)``; a component is named by its smallest node.

    Alternates two steps until the edges stop changing: every node hands its
    larger neighbours to its smallest one, then its smaller neighbours too.
    Long chains shrink by a factor each time, so the number of steps grows with
    the logarithm of a component's size, and there is no limit on it.  A node
    is joined to one row (its smallest neighbour), so a node with very many
    neighbours can be split over tasks.
    """
    checkpoint_root(spark)
    a, b = F.col("a"), F.col("b")
    edges = edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select(b, a))
        smallest = both.groupBy("a").agg(F.min("b").alias("m"))
        edges = both.join(smallest, "a").where(b > a).select(b.alias("a"), F.least("a", "m").alias("b")).distinct()
        smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = (
            edges.join(smallest, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(b.alias("a"), "m"))).alias("e"))
            .select(F.col("e.a").alias("a"), F.col("e.m").alias("b")).where(a != b).distinct().checkpoint()
        )
        before, state = state, edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            roots = edges.select(b).distinct()
            return edges.select(a.alias("node"), b.alias("component")).union(roots.select(b, b))


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Components of a bipartite graph of ``(node, via)`` links, labelled by their smallest node.

    Nodes that share a ``via`` value are linked, transitively.  Each ``via`` is
    first reduced to its smallest node, a minimum that combines map-side, and
    its other nodes are linked to that one.  Returns ``(node, component)`` for
    every node that appears in ``links``; a null ``via`` links nothing.
    """
    known = links.where(F.col("via").isNotNull())
    hub = known.groupBy("via").agg(F.min("node").alias("b"))
    found = components(spark, known.join(hub, "via").select(F.col("node").alias("a"), "b"))
    nodes = links.select("node").distinct()
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def pagerank(
    spark: SparkSession,
    edges: DataFrame,
    nodes: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_iterations: int = 400,
    check_every: int = 10,
) -> DataFrame:
    """PageRank with weighted edges and the rank of dangling nodes spread evenly.

    ``edges``: ``(src, dst, weight)`` on node id columns; ``nodes``: ``(id)``.
    The ranks solve rank(v) = (1 - d)/N + d * (sum_u rank(u) w(u,v) / W(u) + D/N),
    D being the rank held by nodes without out-edges; they sum to 1.

    With a uniform teleport and dangling rank spread uniformly, that
    solution is the solution of x = (1 - d)/N + d * P x (dangling nodes
    kept as sinks) scaled to sum 1.  So the loop needs no per-iteration
    total: every ``check_every`` iterations the vector is checkpointed and
    its L1 change measured, and the final vector is normalised once.
    """
    checkpoint_root(spark)
    n = nodes.count()
    if n == 0:
        return nodes.select("id").withColumn("rank", F.lit(None).cast("double"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_w_out"))
    shares = edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_w_out")).alias("_share"))
    shares = shares.checkpoint()
    ids = nodes.select("id").checkpoint()
    teleport = (1.0 - damping) / n
    # x holds only nodes with incoming flow; every other node is at the teleport value.
    x = shares.select(F.col("dst").alias("id")).distinct().withColumn("x", F.lit(1.0 / n))
    last_checked = x
    for i in range(1, max_iterations + 1):
        side = x.withColumnRenamed("id", "src")
        x = (
            shares.join(side, "src", "left")
            .groupBy(F.col("dst").alias("id"))
            .agg(
                (F.lit(teleport) + F.lit(damping) * F.sum(F.coalesce("x", F.lit(teleport)) * F.col("_share"))).alias("x")
            )
        )
        if i % check_every == 0:
            x = x.checkpoint()
            delta = x.join(last_checked.withColumnRenamed("x", "_old"), "id", "full").agg(
                F.sum(F.abs(F.coalesce("x", F.lit(teleport)) - F.coalesce("_old", F.lit(teleport))))
            ).first()[0]
            last_checked = x
            if delta is None or delta < tolerance:
                break
    else:
        raise RuntimeError(f"ranks still change by {delta} after {max_iterations} rounds")
    x = ids.join(x, "id", "left").select("id", F.coalesce("x", F.lit(teleport)).alias("x"))
    total = x.agg(F.sum("x")).first()[0]
    return x.select("id", (F.col("x") / F.lit(total)).alias("rank"))

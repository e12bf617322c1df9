"""Graph analytics over the who-talks-to-whom graph of addresses.

The algorithms iterate joins and aggregations over an edge table.  Every
iteration reads the previous working table more than once, so without a cut
the query plan would double each round; each round's table is therefore
written as a reliable checkpoint in the session's checkpoint folder, which
keeps plans small and means a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.operators.joins import DEFAULT_BROADCAST_ROWS
from flowtally.session import checkpoint_root


def _keep(df: DataFrame) -> DataFrame:
    """Materialise a round's table as a reliable checkpoint (cuts lineage)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def undirected_edges(pairs: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """Distinct neighbour pairs (node, nbr) in both directions, no self-loops."""
    e = pairs.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    fwd = e.select(F.col(a).alias("node"), F.col(b).alias("nbr"))
    back = e.select(F.col(b).alias("node"), F.col(a).alias("nbr"))
    return fwd.unionByName(back).distinct()


def star_edges(edges: DataFrame, a: str = "node", b: str = "nbr") -> DataFrame:
    """(node, root): every node that has an edge, with the smallest node it reaches.

    Alternates two steps until nothing changes.  The first links every larger
    neighbour of a node to the smallest one around it, the second does the same
    for the smaller neighbours.  Both keep components as they are and flatten
    them to stars in a number of rounds that grows with the logarithm of the
    longest path.  Each step joins the pairs with one minimum per node, so the
    pairs of a hub can be split over tasks; no node's neighbours are collected.
    Roots are not listed.
    """
    pairs = _keep(edges.where(F.col(a) != F.col(b))
                  .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("nbr")).distinct())
    before = None
    while True:
        mark = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "nbr").cast("decimal(38,0)"))).first()
        if mark == before:
            return pairs.withColumnRenamed("nbr", "root")
        before = mark
        both = pairs.unionByName(pairs.select(F.col("nbr").alias("node"), F.col("node").alias("nbr")))
        lowest = both.groupBy("node").agg(F.least(F.min("nbr"), F.col("node")).alias("low"))
        large = (both.where("nbr > node").join(lowest, "node")
                 .select(F.col("nbr").alias("node"), F.col("low").alias("nbr")).distinct())
        large = _keep(large)
        lowest = large.groupBy("node").agg(F.min("nbr").alias("low"))
        small = (large.join(lowest, "node").where("nbr != low")
                 .select(F.col("nbr").alias("node"), F.col("low").alias("nbr")))
        pairs = _keep(small.unionByName(lowest.withColumnRenamed("low", "nbr")).distinct())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component of every node: the smallest node id reachable from it.

    ``nodes`` has column ``node``; ``edges`` has (node, nbr) in any direction.
    Returns (node, component, size).
    """
    stars = star_edges(edges)
    labels = (nodes.select("node").distinct().join(stars, "node", "left")
              .select("node", F.coalesce("root", "node").alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("node", "component", "size")


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
             tolerance: float = 1e-10, max_iterations: int = 300) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread evenly.

    ``nodes`` has column ``node``; ``edges`` has distinct (src, dst) pairs.
    Iterates rank(v) = (1-d)/N + d * (sum of rank(u)/outdeg(u) over u->v
    + D/N), D being the rank held by nodes without out-edges, until the L1
    change falls under ``tolerance``.  Returns (node, rank), summing to 1.
    """
    nodes = _keep(nodes)
    edges = _keep(edges)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    outdeg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    state = (nodes.join(outdeg, nodes.node == outdeg.src, "left")
             .select("node", F.coalesce("outdeg", F.lit(0)).alias("outdeg"),
                     F.lit(1.0 / n).alias("rank")))
    state = _keep(state)
    dangling = state.where(F.col("outdeg") == 0).agg(F.sum("rank")).first()[0] or 0.0
    weighted = edges.select(F.col("src").alias("node"), "dst")
    for i in range(1, max_iterations + 1):
        contrib = (weighted.join(state, "node")
                   .select(F.col("dst").alias("node"), (F.col("rank") / F.col("outdeg")).alias("c"))
                   .groupBy("node").agg(F.sum("c").alias("c")))
        base = (1.0 - damping) / n + damping * dangling / n
        nxt = (state.join(contrib, "node", "left")
               .select("node", "outdeg",
                       (F.lit(base) + damping * F.coalesce("c", F.lit(0.0))).alias("rank"),
                       F.col("rank").alias("prev")))
        nxt = _keep(nxt)
        stats = nxt.agg(F.sum(F.abs(F.col("rank") - F.col("prev"))).alias("delta"),
                        F.sum(F.when(F.col("outdeg") == 0, F.col("rank"))).alias("dangling")).first()
        state = nxt.select("node", "outdeg", "rank")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] < tolerance:
            return state.select("node", "rank")
    raise RuntimeError(f"ranks still change by more than {tolerance} after {max_iterations} rounds")


def earliest_arrivals(contacts: DataFrame, start: str, since: Column,
                      max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """When each node can first be reached from ``start`` through contacts whose times rise.

    ``contacts`` has (src, dst, at); rows with a null are ignored.  A contact
    passes on what its source had strictly before it.  Returns (node, at, via):
    ``via`` is the smallest source that reaches the node at that time, null for
    ``start``, which is reached at ``since``.

    Every round follows the contacts of the nodes whose time has improved, so
    the rounds grow with the contacts on a chain and not with time.  Those nodes
    are broadcast while they are few; beyond the bound, both sides are shuffled.
    """
    contacts = _keep(contacts.where((F.col("at") > since) & (F.col("src") != F.col("dst")) & (F.col("dst") != start))
                     .distinct())
    reached = _keep(contacts.sparkSession.range(1).select(
        F.lit(start).alias("node"), since.alias("at"), F.lit(None).cast("string").alias("via")))
    better = F.broadcast(reached)
    while True:
        found = (contacts.join(better.select(F.col("node").alias("src"), F.col("at").alias("had")), "src")
                 .where("at > had").groupBy(F.col("dst").alias("node"))
                 .agg(F.min(F.struct("at", F.col("src").alias("via"))).alias("first")))
        before = reached.select("node", F.struct("at", "via").alias("first"), F.col("at").alias("before"))
        reached = _keep(before.unionByName(found, allowMissingColumns=True).groupBy("node")
                        .agg(F.min("first").alias("first"), F.min("before").alias("before"))
                        .select("node", "first.at", "first.via", "before"))
        better = reached.where("before is null or at < before")
        count = better.count()
        if count == 0:
            return reached.drop("before")
        if count <= max_broadcast_rows:
            better = F.broadcast(better)

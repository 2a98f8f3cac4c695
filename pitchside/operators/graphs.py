"""Graph algorithms on the who-played-whom graph, as iterative DataFrame jobs.

Each iteration is a join and an aggregate over the edge table; lineage is cut
with ``checkpoint()`` (the session's checkpoint folder) so long iterations
neither grow the plan nor recompute from the start after an executor loss.
Only one scalar per iteration (a convergence measure) reaches the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node: the least node in its connected component.

    ``edges`` has columns ``src`` and ``dst`` (undirected, any orderable type).
    Returns ``node``, ``component`` and ``component_size``. Rows with a null end
    are ignored.

    Each round links every node's larger neighbours, then its smaller ones, to
    the least of them (the large-star and small-star steps of Kiveris et al.,
    2014). The edges turn into one star per component after a number of rounds
    that grows with the logarithm of the graph's width. The loop ends only when
    a round changes nothing.
    """
    checkpoint_dir(edges.sparkSession)
    ends = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    nodes = ends.select(F.col("src").alias("node")).union(ends.select(F.col("dst").alias("node"))).distinct()
    links = (
        ends.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")).distinct().checkpoint()
    )

    def summary(table: DataFrame):
        # order-free digest of the edge set; decimal so that the sum cannot overflow
        digest = F.xxhash64("high", "low").cast("decimal(20,0)")
        return tuple(table.agg(F.count(F.lit(1)), F.sum(digest)).first())

    before = None
    after = summary(links)
    while after != before:
        both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least"))
        large = (
            both.join(least, "high").where(F.col("low") > F.col("high"))
            .select(F.col("low").alias("high"), F.least("high", "least").alias("low")).distinct()
        )
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        links = large.join(least, "high").select(
            F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low")).alias("high"),
            F.col("least").alias("low"),
        ).distinct().checkpoint()
        before, after = after, summary(links)
    labels = nodes.join(links, nodes["node"] == links["high"], "left").select(
        "node", F.coalesce("low", "node").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("node", "component", "component_size")


def pagerank(weighted_edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-13,
             max_iterations: int = 1000, check_every: int = 10) -> DataFrame:
    """PageRank of every node of a weighted directed graph (``src``, ``dst``, ``weight``).

    Weight leaving a node is split in proportion to edge weights; nodes without
    outgoing weight spread their score evenly over all nodes. Because that
    spread uses the same uniform vector as the teleport term, the scores are
    the normalised solution of y = (1 - d)/N + d P^T y, where P has no rows for
    those nodes. Each step is then one join and one aggregate over the edges
    and reads the previous step once. Steps are chained lazily and
    materialised with a checkpoint every ``check_every`` steps, where the
    change is compared with ``tolerance``.
    """
    checkpoint_dir(weighted_edges.sparkSession)
    spark = weighted_edges.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    w = weighted_edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    # nodes and shares keep a fixed hash partitioning on the node key, so each step
    # joins them without moving them; only the aggregate by destination shuffles
    nodes = (
        w.select(F.col("src").alias("node")).union(w.select(F.col("dst").alias("node"))).distinct()
        .repartition(parts, "node").checkpoint()
    )
    n = nodes.count()
    out_weight = w.groupBy("src").agg(F.sum("weight").alias("total"))
    shares = (
        w.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("total")).alias("share"))
        .repartition(parts, "src").checkpoint()
    )
    y = nodes.select("node", F.lit(1.0 / n).alias("y")).checkpoint()

    def step(current: DataFrame) -> DataFrame:
        inflow = shares.join(current, shares["src"] == current["node"]).groupBy("dst").agg(
            F.sum(F.col("y") * F.col("share")).alias("inflow")
        )
        return nodes.join(inflow, nodes["node"] == inflow["dst"], "left").select(
            "node", (F.lit((1 - damping) / n) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("y")
        )

    done, delta = 0, None
    while delta is None or delta >= tolerance:
        if done >= max_iterations:
            raise RuntimeError(f"scores still change by {delta} after {done} steps; the tolerance is {tolerance}")
        previous = y
        for _ in range(check_every):
            y = step(y)
        y = y.checkpoint()
        done += check_every
        delta = y.alias("a").join(previous.alias("b"), "node").agg(F.sum(F.abs(F.col("a.y") - F.col("b.y")))).first()[0]
    total = y.agg(F.sum("y")).first()[0]
    return y.select("node", (F.col("y") / F.lit(total)).alias("score"))

"""Graph algorithms built on iterative joins. Each iteration is persisted to shared storage to avoid recomputation."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.skew import salted_join, broadcast_or_salted_join
from riskloom.storage.parquet import write_table
from riskloom.storage.workspace import checkpointed, new_folder


def _distinct_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical_edges.filter(F.col("a") != F.col("b")).distinct()


def _select_local_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the node with the lowest seeded hash among itself and its neighbours."""
    priority = {name: F.xxhash64(name, F.lit(seed)) for name in ("a", "b", "leader")}
    leader = F.when(priority["a"] < priority["b"], F.col("a")).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), leader.alias("leader")
    )
    return candidates.groupBy("node").agg(
        F.min_by("leader", priority["leader"]).alias("leader")
    )


def _map_to_leaders(
    df: DataFrame, node_col: str, leaders: DataFrame, leader_rows: int
) -> DataFrame:
    """Replace each node in `node_col` with its leader, if it has one."""
    joined = broadcast_or_salted_join(
        df,
        leaders.withColumnRenamed("node", node_col),
        [node_col],
        df.columns,
        leader_rows,
        "left",
    )
    return joined.withColumn(node_col, F.coalesce("leader", node_col)).drop("leader")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node`, given edges between bigint ids `a` and `b`. Self-loops are ignored.

    Each iteration contracts the graph by merging every node into its local leader, which takes a logarithmic
    number of iterations even on long chains (Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via
    Local Contractions", 2018). Each priority ordering is used twice, which collapses any star graph.
    """
    folder = new_folder(edges.sparkSession, "components")
    contractions: list[tuple[DataFrame, int]] = []
    for iteration in count():
        # Writing a table, unlike checkpointing, resets the size estimates that repeated self-joins inflate.
        edges = write_table(_distinct_edges(edges), f"{folder}/{iteration}")
        max_nodes = 2 * edges.count()
        if not max_nodes:
            break
        leaders = checkpointed(_select_local_leaders(edges, seed=iteration // 2))
        contractions.append((leaders, max_nodes))
        edges = _map_to_leaders(
            _map_to_leaders(edges, "a", leaders, max_nodes), "b", leaders, max_nodes
        )

    if not contractions:
        return edges.toDF("node", "component")
    final_leaders, max_nodes = contractions.pop()
    for leaders, prev_max_nodes in reversed(contractions):
        resolved = _map_to_leaders(
            leaders.toDF("member", "via"), "via", final_leaders, max_nodes
        )
        final_leaders = checkpointed(
            resolved.select(F.col("member").alias("node"), F.col("via").alias("leader"))
        )
        max_nodes = prev_max_nodes
    return final_leaders.toDF("node", "component")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute weighted PageRank, as `node` and `rank`, over edges from `origin` to `target` with a positive `weight`.

    Dangling nodes distribute their rank evenly across all nodes. Iteration stops once no rank changes by more
    than `tolerance` times the smallest possible rank, which bounds every relative error by `tolerance`.
    """
    edges = checkpointed(edges)
    endpoints = edges.select(F.col("origin").alias("node"), "weight").union(
        edges.select("target", F.lit(None))
    )
    nodes = checkpointed(
        endpoints.groupBy("node")
        .agg(F.sum("weight").alias("outgoing"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    node_count, origin_count = nodes.agg(F.count("*"), F.count("outgoing")).first()
    if not node_count:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    for endpoint in ("origin", "target"):
        node_ids = nodes.select(
            F.col("node").alias(endpoint), F.col("id").alias(f"{endpoint}_id")
        )
        edges = checkpointed(
            salted_join(edges, node_ids, [endpoint], edges.columns).drop(endpoint)
        )

    ranks = nodes.select("id", "outgoing", F.lit(1 / node_count).alias("rank"))
    base_rank = (1 - damping) / node_count
    dangling_mass = 1 - origin_count / node_count
    max_delta = 1.0
    while max_delta > tolerance * base_rank:
        shares = ranks.select(
            F.col("id").alias("origin_id"),
            (F.col("rank") / F.col("outgoing")).alias("share"),
        )
        contributions = broadcast_or_salted_join(
            edges, shares, ["origin_id"], ["target_id"], node_count
        ).select(
            F.col("target_id").alias("id"),
            (F.col("share") * F.col("weight")).alias("received"),
        )
        new_rank = F.zeroifnull(F.sum("received")) * damping + (
            base_rank + damping * dangling_mass / node_count
        )
        ranks = checkpointed(
            ranks.unionByName(contributions, allowMissingColumns=True)
            .groupBy("id")
            .agg(
                F.max("outgoing").alias("outgoing"),
                F.max("rank").alias("previous"),
                new_rank.alias("rank"),
            )
        )
        max_delta, dangling_mass = ranks.agg(
            F.max(F.abs(F.col("rank") - F.col("previous"))),
            F.sum(F.nvl2("outgoing", F.lit(0.0), "rank")),
        ).first()
    return nodes.join(ranks.select("id", "rank"), "id").select("node", "rank")

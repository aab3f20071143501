"""Delta PageRank over vertex and edge DataFrames, run to a tolerance.

Recurrence: every vertex starts with rank = delta = reset; each vertex whose
delta exceeds ``tol`` sends delta / out-degree along each outgoing edge; a
vertex's new delta is (1 - reset) times what it received and is added to its
rank; this repeats until nothing is sent, and ranks are finally scaled to sum
to the number of vertices.

Parallel edges are collapsed into one weighted edge, edges are partitioned by
source once and kept, only active vertices send, and lineage is cut with a
reliable checkpoint every few rounds so a lost executor recomputes at most
those rounds. Once nothing is sent a round changes nothing, so several rounds
run per Spark job and convergence is checked once per group of rounds.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.lake import checkpoint_dir


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    tol: float = 1e-4,
    reset: float = 0.15,
    max_iter: int | None = None,
    rounds_per_check: int = 4,
    split: int = 1_000_000,
    vertex: str = "id",
    src: str = "src",
    dst: str = "dst",
) -> DataFrame:
    """Return (``vertex``, rank) for every vertex; edge endpoints must be vertices.

    The links of a source with more than ``split`` of them are dealt into parts, so
    that no task holds all links of a busy source.
    """
    spark = vertices.sparkSession
    checkpoint_dir(spark)
    damping = 1.0 - reset
    out_degree = edges.groupBy(src).agg(F.count(F.lit(1)).alias("_deg"))
    parts = F.ceil(F.coalesce(F.col("_deg"), F.lit(0)) / split).cast("int")
    weighted = (
        edges.groupBy(src, dst)
        .agg(F.count(F.lit(1)).alias("_mult"))
        .join(out_degree, src)
        .select(
            F.col(src).alias("_src"), F.col(dst).alias("_dst"), (F.col("_mult") / F.col("_deg")).alias("_w"),
            F.pmod(F.xxhash64(dst), parts).cast("int").alias("_part"),
        )
        .repartition("_src", "_part")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    state = (
        vertices.select(F.col(vertex).alias("_id"))
        .distinct()
        .join(out_degree.select(F.col(src).alias("_id"), "_deg"), "_id", "left")
        .select(
            "_id",
            F.lit(reset).alias("_rank"),
            F.lit(reset).alias("_delta"),
            parts.alias("_parts"),
        )
        .checkpoint(eager=True)
    )
    rounds = 0

    def active(frame: DataFrame) -> DataFrame:
        sending = frame.filter((F.col("_delta") > tol) & (F.col("_parts") > 0))
        every_part = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
        return sending.select(F.col("_id").alias("_src"), "_delta", every_part.alias("_part"))

    while (max_iter is None or rounds < max_iter) and not active(state).isEmpty():
        group = rounds_per_check if max_iter is None else min(rounds_per_check, max_iter - rounds)
        cached = []
        for _ in range(group):
            received = (
                weighted.join(active(state), ["_src", "_part"])
                .groupBy("_dst")
                .agg(F.sum(F.col("_delta") * F.col("_w")).alias("_recv"))
            )
            step = F.lit(damping) * F.coalesce(F.col("_recv"), F.lit(0.0))
            # Caching each round keeps the plan linear: the next round reads a cached leaf.
            state = state.join(received, state["_id"] == received["_dst"], "left").select(
                "_id", (F.col("_rank") + step).alias("_rank"), step.alias("_delta"), "_parts"
            ).persist(StorageLevel.MEMORY_AND_DISK)
            cached.append(state)
            rounds += 1
        state = state.checkpoint(eager=True)
        for frame in cached:
            frame.unpersist()
    state = state.checkpoint(eager=True)
    weighted.unpersist()
    totals = state.agg(F.count(F.lit(1)).alias("n"), F.sum("_rank").alias("s")).first()
    scale = float(totals["n"]) / float(totals["s"]) if totals["s"] else 1.0
    return state.select(F.col("_id").alias(vertex), (F.col("_rank") * F.lit(scale)).alias("rank"))

"""Copy lineage: follow copy-of links from each snapshot back to its original.

Pointer doubling: every round each snapshot jumps to its pointer's pointer,
adding the hop counts, so a chain of length L resolves in about log2(L)
rounds of one equi-join each. Each round's result is checkpointed to the
shared folder, so a lost executor costs one round, not the whole history.
Snapshots whose walk never reaches an original (members of a cycle and
those leading into one) stop improving; they get null origin and hops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.session import cut_lineage


def copy_chain_origin(current: DataFrame) -> DataFrame:
    """Per snapshot: the original it was copied from (through copies of copies) and the hops."""
    nodes = current.select("snapshot_id", "source_snapshot_id").dropDuplicates(["snapshot_id"])
    ids = nodes.select(F.col("snapshot_id").alias("pid"))
    # A link counts only when the referenced snapshot exists.
    parent = (nodes.join(ids, nodes.source_snapshot_id == ids.pid, "left")
              .select("snapshot_id", F.col("pid").alias("parent")))
    state = cut_lineage(parent.select(
        "snapshot_id",
        F.coalesce(F.col("parent"), F.col("snapshot_id")).alias("ptr"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).alias("hops"),
        F.col("parent").isNull().alias("done")))
    pending = state.where(~F.col("done")).count()
    while pending:
        nxt = state.select(F.col("snapshot_id").alias("n_id"), F.col("ptr").alias("n_ptr"),
                           F.col("hops").alias("n_hops"), F.col("done").alias("n_done"))
        todo = state.where(~F.col("done"))
        jumped = todo.join(nxt, todo.ptr == nxt.n_id).select(
            "snapshot_id", F.col("n_ptr").alias("ptr"), (F.col("hops") + F.col("n_hops")).alias("hops"),
            F.col("n_done").alias("done"))
        state = cut_lineage(state.where(F.col("done")).unionByName(jumped))
        still = state.where(~F.col("done")).count()
        if still == pending:
            break
        pending = still
    return state.select("snapshot_id",
                        F.when(F.col("done"), F.col("ptr")).alias("origin_id"),
                        F.when(F.col("done"), F.col("hops")).cast("int").alias("hops"))

"""Tree operators over ``(keys, id, parent_id)`` tables.

The ancestor closure is built by path doubling. If ``C`` holds every pair up to distance ``m``,
then every pair at a distance in ``(m, 2m]`` is a pair at exactly distance ``m`` followed by a
pair of ``C``; so one equi-join per round doubles the known distance, and a tree of depth ``D``
needs ``ceil(log2 D)`` rounds. In a tree a node has one ancestor per distance, so no pair is
found twice. Lineage is cut with ``checkpoint()`` after every round (the folder comes from
``spark.checkpoint.dir``). Descendant counts, subtree sums and re-parenting are aggregates over
the closure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spantrail.session import checkpoint_dir

MAX_ROUNDS = 40


def ancestor_closure(nodes: DataFrame, keys: list[str], id_col: str = "id", parent_col: str = "parent_id",
                     max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """All ``(keys, id, ancestor, distance)`` pairs reachable by following parent links.

    Raises when the links do not end (a cycle), instead of returning a truncated closure.
    """
    checkpoint_dir(nodes.sparkSession)
    closure = (nodes.filter(F.col(parent_col).isNotNull())
               .select(*keys, F.col(id_col).alias("id"), F.col(parent_col).alias("ancestor"),
                       F.lit(1).alias("distance"))
               .checkpoint())
    m = 1
    for _ in range(max_rounds):
        frontier = closure.filter(F.col("distance") == m).select(
            *[F.col(k).alias(f"_f_{k}") for k in keys], F.col("id").alias("_f_id"),
            F.col("ancestor").alias("_mid"), F.col("distance").alias("_d1"))
        known = closure.select(*[F.col(k).alias(f"_c_{k}") for k in keys], F.col("id").alias("_c_id"),
                               F.col("ancestor").alias("_c_anc"), F.col("distance").alias("_d2"))
        cond = [F.col(f"_f_{k}") == F.col(f"_c_{k}") for k in keys] + [F.col("_mid") == F.col("_c_id")]
        new = (frontier.join(known, cond)
               .select(*[F.col(f"_f_{k}").alias(k) for k in keys], F.col("_f_id").alias("id"),
                       F.col("_c_anc").alias("ancestor"), (F.col("_d1") + F.col("_d2")).alias("distance"))
               .checkpoint())
        if new.isEmpty():
            return closure
        closure = closure.unionByName(new).checkpoint()
        m *= 2
    raise RuntimeError("parent links did not end after path doubling; the table has a cycle")


def with_self(closure: DataFrame, nodes: DataFrame, keys: list[str], id_col: str = "id") -> DataFrame:
    """Closure plus one ``(id, id, 0)`` row per node, for subtree aggregates that include the root."""
    return closure.unionByName(nodes.select(*keys, F.col(id_col).alias("id"), F.col(id_col).alias("ancestor"),
                                            F.lit(0).alias("distance")))

"""Pairs of sets that share members, whatever single members are in most sets.

To share ``at_least`` members, two sets must share one that is not among the ``at_least - 1`` most
common members of either (prefix filtering). So pairs are only looked for through the other members, and
the member that nearly every set has is never one of them. Members that are still common are split into
blocks of sets, so that no task meets all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.session import store

#: Sets of one member that a task pairs with all others of that member.
BLOCK_SETS = 500


def shared_members(rows: DataFrame, owner: str, member: str, at_least: int, block_sets: int = BLOCK_SETS) -> DataFrame:
    """``owner, other, n_shared, n_own, n_other`` for every ordered pair of sets that share enough.

    ``rows`` lists the members of each set; repeated rows count once and rows with a NULL are ignored.
    ``n_own`` and ``n_other`` are the sizes of the two sets.
    """
    rows = store(rows.select(F.col(owner).alias("owner"), F.col(member).alias("member")).dropna().distinct(), "members")
    common = rows.groupBy("member").agg(F.count("*").alias("n_sets"))
    ranked = store(rows.join(common.where("n_sets > 1"), "member"), "shared")  # others link nothing
    most = Window.partitionBy("owner").orderBy(F.desc("n_sets"), F.desc("member"))
    last = (ranked.withColumn("rank", F.row_number().over(most)).where(F.col("rank") < at_least)
            .groupBy("owner").agg(F.collect_list("member").alias("last")))
    sizes = rows.groupBy("owner").agg(F.count("*").alias("size")).where(F.col("size") >= at_least)
    about = F.struct("owner", "size", F.coalesce("last", F.array().cast(last.schema["last"].dataType)).alias("last"))
    dealt = (ranked.join(sizes.join(last, "owner", "left").select("owner", about.alias("of")), "owner")
             .withColumn("blocks", F.ceil(F.col("n_sets") / block_sets).cast("int"))
             .withColumn("first", ~F.array_contains("of.last", F.col("member"))))
    left = dealt.where("first").select("member", F.pmod(F.xxhash64("owner"), "blocks").cast("int").alias("block"), F.col("of").alias("a"))
    right = dealt.select("member", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col("of").alias("b"), "first")
    # A member that only one of the two sets has among its last is met in one direction, so it counts for both.
    met = left.join(right, ["member", "block"]).where("a.owner != b.owner")
    both = met.select("a", "b").union(met.where("not first").select(F.col("b").alias("a"), F.col("a").alias("b")))
    counted = both.groupBy("a", "b").agg(F.count("*").alias("n"))
    return (counted.withColumn("n_shared", F.col("n") + F.size(F.array_intersect("a.last", "b.last"))).where(F.col("n_shared") >= at_least)
            .select(F.col("a.owner").alias("owner"), F.col("b.owner").alias("other"), "n_shared",
                    F.col("a.size").alias("n_own"), F.col("b.size").alias("n_other")))

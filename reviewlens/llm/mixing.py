"""Mix sources to target weights by thresholds on a document hash.

Every document gets a fixed hash. A source's budget of words becomes a threshold on that hash:
documents below it are taken. Thresholds are found on histograms (words summed by source and
hash bucket); only the bucket in which a budget ends is opened again at a finer grain, so no
documents are sorted. A source that must repeat has one budget for each pass over it. They
nest: what a later pass takes, the earlier ones take too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.session import store

#: Bits of the hash that each histogram resolves; five of them resolve it wholly.
BUCKET_BITS = 12
HASH_BITS = 60
#: Weights of the sources in code point order of their names, repeated as needed.
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size`` (one row each) to the same with ``target``.

    The targets share the sum of all sizes by weight. A source stops at ``max_repeats`` times its
    size and its excess is shared again by weight. With the sources ordered by cap per weight,
    the first k are capped for the smallest k at which the next source's share fits its cap.
    The windows hold one row per source, not documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)),
                               (F.row_number().over(by_name) - 1) % len(weights) + 1).cast("double"))
    cap = F.col("source_size") * F.lit(float(max_repeats))
    by_room = Window.orderBy(F.col("room"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    shared = (
        ranked.withColumn("cap", cap).withColumn("room", F.col("cap") / F.col("weight"))
        .withColumn("left_words", F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("left_weight", F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("unit", F.col("left_words") / F.col("left_weight"))
        .withColumn("unit", F.min(F.when(F.col("unit") <= F.col("room"), F.struct("room", "unit"))).over(everything)["unit"]))
    return shared.select("source", "source_size",
                         F.coalesce(F.least("cap", F.col("unit") * F.col("weight")), F.lit(0.0)).alias("target"))


def _thresholds(docs: DataFrame, targets: DataFrame, max_repeats: int) -> DataFrame:
    """``source, repeat, threshold``: pass ``repeat`` takes the hashes below ``threshold``."""
    budget = F.least(F.greatest(F.col("target") - F.col("source_size") * F.col("repeat"), F.lit(0.0)),
                     F.col("source_size").cast("double"))
    open_ = (targets.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
             .select("source", "repeat", budget.alias("budget"), F.lit(0).cast("long").alias("threshold")))
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        bucket = F.shiftright("hash", shift)
        parent = F.shiftright("hash", shift + BUCKET_BITS)
        rows = docs
        if shift < HASH_BITS - BUCKET_BITS:
            edges = open_.select(F.col("source").alias("s"), F.shiftright("threshold", shift + BUCKET_BITS).alias("p")).distinct()
            rows = docs.join(edges, docs["source"].eqNullSafe(edges["s"]) & (parent == edges["p"]), "left_semi")
        counts = rows.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
        running = Window.partitionBy("source", F.shiftright("bucket", BUCKET_BITS)).orderBy("bucket")
        counts = counts.withColumn("upto", F.sum("words").over(running)).withColumnRenamed("source", "s")
        # Whole buckets that fit the budget are taken; the bucket after them is opened next.
        fits = (open_.join(counts, open_["source"].eqNullSafe(counts["s"])
                           & (F.shiftright("threshold", shift + BUCKET_BITS) == F.shiftright("bucket", BUCKET_BITS)), "left")
                .groupBy("source", "repeat", "budget", "threshold")
                .agg(F.max(F.when(F.col("upto") <= F.col("budget"), F.struct("bucket", "upto"))).alias("whole"),
                     F.min(F.when(F.col("upto") > F.col("budget"), F.struct("bucket", "words", "upto"))).alias("cut")))
        below = F.coalesce(F.col("whole.upto"), F.lit(0))
        if shift:
            passed = F.when(F.col("cut").isNotNull(), F.shiftleft("cut.bucket", shift)).otherwise(
                F.shiftleft(F.col("whole.bucket") + 1, shift))
        else:
            # One hash value is left: take it if that comes nearer to the budget.
            nearer = F.col("cut.upto") - F.col("budget") < F.col("budget") - below
            passed = F.when(F.col("cut").isNotNull(), F.col("cut.bucket") + nearer.cast("long")).otherwise(
                F.col("whole.bucket") + 1)
        open_ = store(fits.select("source", "repeat",
                                  (F.col("budget") - below).alias("budget"),
                                  F.coalesce(passed, F.col("threshold")).alias("threshold")), "mix-thresholds")
    return open_


def _hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)


def plan_mix(docs: DataFrame, weights: tuple[int, ...], max_repeats: int) -> tuple[DataFrame, DataFrame]:
    """``doc_id, source, size, hash`` of every document, and per source (``s``) its size, target and
    the ascending thresholds below which a hash is taken once, twice and so on."""
    sized = store(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _hash().alias("hash")), "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = store(source_targets(totals, weights, max_repeats), "mix-targets")
    limits = _thresholds(sized, targets, max_repeats).groupBy("source").agg(
        F.sort_array(F.collect_list("threshold")).alias("thresholds")).withColumnRenamed("source", "s")
    plan = store(targets.join(limits, targets["source"].eqNullSafe(limits["s"])).select(
        "s", "source_size", "target", "thresholds"), "mix-plan")
    return sized, plan


def _repeats(hash_: Column, thresholds: str = "thresholds") -> Column:
    return F.size(F.filter(thresholds, lambda t: hash_ < t))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``doc_id, source, text`` to ``doc_id, source, size, source_size, target, repeats, taken``.

    ``repeats`` is how often the mix holds the document (0 to ``max_repeats``), ``taken`` its
    words in the mix. The hash covers doc_id and text, so reruns agree and rows without an id
    are still told apart; rows alike in both share one fate. Null text has size 0 and a null
    source is a source of its own. Without words every target is 0 and nothing is taken.
    """
    sized, plan = plan_mix(docs, weights, max_repeats)
    return (sized.join(plan, sized["source"].eqNullSafe(plan["s"])).withColumn("repeats", _repeats(F.col("hash")))
            .select("doc_id", "source", "size", "source_size", "target", "repeats",
                    (F.col("size") * F.col("repeats")).alias("taken")))


def take_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mix itself: ``docs`` with each row as often as :func:`mix_sources` says."""
    _, plan = plan_mix(docs, weights, max_repeats)
    plan = plan.select(F.col("s").alias("_source"), F.col("thresholds").alias("_thresholds"))
    chosen = docs.join(plan, docs["source"].eqNullSafe(plan["_source"])).withColumn("_repeats", _repeats(_hash(), "_thresholds"))
    return (chosen.where("_repeats > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_repeats"))))
            .select(*[docs[name] for name in docs.columns]))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """The mix of the whole ``documents`` table."""
    return mix_sources(spark.read.parquet(f"{root}/documents.parquet")).drop("source", "repeats")

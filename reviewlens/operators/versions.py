"""Every version of each review, with the snapshots that showed it.

The stored table has a row for each unbroken run of a location's snapshots that show a review in one
version. It also has a row without ``review_id`` for each snapshot: a snapshot may hold no review or
change none, and runs end at the next snapshot whatever it holds. One write so replaces both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import is_month, location_from_path, month_folder
from reviewlens.operators.reviews import review_file_lines
from reviewlens.operators.snapshots import REVIEW_VALUE

RUNS = ("location string, review_id long, from_month string, to_month string, "
        "listing_id string, date date, reviewer_id long, reviewer_name string, comments string")
_COLUMNS = ["location", "review_id", "from_month", "to_month", *REVIEW_VALUE]


def landed_snapshots(lines: DataFrame) -> DataFrame:
    """Each ``location`` and ``month`` with a review file; ``late`` ones landed after a newer snapshot."""
    path = F.col("file_path")
    landed = (review_file_lines(lines).where(is_month(month_folder(path)))
              .groupBy(location_from_path(path).alias("location"), month_folder(path).alias("month"))
              .agg(F.min("landed_at").alias("landed_at")))
    newer = Window.partitionBy("location").orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    return landed.select("location", "month", F.coalesce(F.min("landed_at").over(newer) < F.col("landed_at"), F.lit(False)).alias("late"))


def _calendar(history: DataFrame, landing: DataFrame) -> DataFrame:
    """Per location, its snapshot months in order: ``months`` all, ``fresh`` those landing now, ``after`` those
    that follow a fresh one."""
    known = history.where("review_id is null").select("location", F.col("from_month").alias("month"), F.lit(False).alias("now"))
    both = known.unionByName(landing.select("location", "month", F.lit(True).alias("now")))
    found = both.groupBy("location").agg(F.array_sort(F.collect_set("month")).alias("months"),
                                         F.array_sort(F.collect_set(F.when(F.col("now"), F.col("month")))).alias("fresh"))
    return found.withColumn("after", F.array_compact(F.transform(
        "fresh", lambda m: F.get(F.col("months"), F.array_position(F.col("months"), m).cast("int")))))


def fit_snapshots(history: DataFrame, landing: DataFrame, reviews: DataFrame) -> DataFrame:
    """The history of the locations in ``history`` after the snapshots ``landing`` (location, month).

    ``reviews`` is the quoted parse of their files; rows of other snapshots are ignored. Snapshots may
    land in any order, several at once, and one that lands again replaces its earlier content. Stored
    runs are cut where a snapshot lands within them, its reviews become runs of one snapshot, and runs
    that then touch in the same version are joined again. So the earlier snapshots aren't read.
    """
    calendar = _calendar(history, landing)
    within = lambda m: (m >= F.col("from_month")) & (F.col("to_month").isNull() | (m < F.col("to_month")))
    kept = lambda m: within(m) & ~F.array_contains("fresh", m) & ((m == F.col("from_month")) | F.array_contains("after", m))
    pieces = (history.where("review_id is not null").join(calendar, "location").withColumn("cuts", F.filter("fresh", within))
              .withColumn("start", F.explode(F.when(F.size("cuts") == 0, F.array("from_month")).otherwise(F.filter("months", kept))))
              .withColumn("to_month", F.coalesce(F.array_min(F.filter("cuts", lambda m: m > F.col("start"))), "to_month"))
              .withColumn("from_month", F.col("start")).select(*_COLUMNS))
    shown = (reviews.where("review_id is not null").withColumnRenamed("snapshot_month", "from_month")
             .join(landing.select("location", F.col("month").alias("from_month")).distinct(), ["location", "from_month"])
             .join(calendar, "location")
             .withColumn("to_month", F.get("months", F.array_position("months", F.col("from_month")).cast("int")))
             .select(*_COLUMNS, "file_path", "line_no"))
    # Dealt once by review, so that none of the steps below moves the texts again. A file's last row of a review counts.
    dealt = (pieces.unionByName(shown, allowMissingColumns=True).repartition("location", "review_id")
             .groupBy("location", "review_id", "from_month")
             .agg(F.max_by(F.struct("to_month", *REVIEW_VALUE), F.struct("file_path", "line_no")).alias("shown"))
             .select("location", "review_id", "from_month", "shown.*"))
    in_turn = Window.partitionBy("location", "review_id").orderBy("from_month")
    version = F.struct(*REVIEW_VALUE)
    goes_on = (F.lag("to_month").over(in_turn) == F.col("from_month")) & F.lag(version).over(in_turn).eqNullSafe(version)
    runs = (dealt.withColumn("begins", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
            .withColumn("run", F.sum("begins").over(in_turn)).groupBy("location", "review_id", "run")
            .agg(F.min("from_month").alias("from_month"), F.max_by("to_month", "from_month").alias("to_month"),
                 F.min_by(version, "from_month").alias("version")))
    nothing = [F.lit(None).alias(c) for c in ["to_month", *REVIEW_VALUE]]
    marks = calendar.select("location", F.lit(None).cast("long").alias("review_id"), F.explode("months").alias("from_month"), *nothing)
    return runs.select("location", "review_id", "from_month", "to_month", "version.*").unionByName(marks)


def reviews_as_of(history: DataFrame, month: str) -> DataFrame:
    """The reviews of each location's latest snapshot up to ``month``."""
    return history.where(F.col("review_id").isNotNull() & (F.col("from_month") <= month)
                         & (F.col("to_month").isNull() | (F.col("to_month") > month)))

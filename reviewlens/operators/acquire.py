"""From index pages to a download manifest, and from the manifest to the landing zone.

Index pages link to dataset files at ``.../<location>/<yyyy-mm-dd>/<any>/<file>``. Each
allowed link becomes a landing target ``<yyyy-mm>/<location>-<file>``; of several links to one
target the first on the pages, by (page_id, pos), wins. Targets already present in the landing
zone are not fetched again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.html_links import page_hrefs
from reviewlens.functions.text import quarter_label

# File names the acquisition fetches; a link must end in exactly one of them.
DATASET_FILES = (
    "listings.csv.gz", "calendar.csv.gz", "reviews.csv.gz", "listings.csv", "reviews.csv",
    "neighbourhoods.csv", "neighbourhoods.geojson",
)
MIN_SEGMENTS = 4


def extract_links(pages: DataFrame) -> DataFrame:
    """One row per anchor of each page with html: page_id, 1-based pos, href (NULL if absent)."""
    return (pages.where(F.col("html").isNotNull())
            .select("page_id", F.posexplode(page_hrefs(F.col("html"))).alias("_pos", "href"))
            .select("page_id", (F.col("_pos") + 1).cast("int").alias("pos"), "href"))


def _segments(href: Column) -> Column:
    return F.split(href, "/")


def _segment(href: Column, n: int) -> Column:
    return F.try_element_at(_segments(href), F.lit(-n))


def link_class(href: Column) -> Column:
    """Why a link is not a dataset link, or NULL if it is one."""
    n = F.size(_segments(href))
    return (F.when(href.isNull(), "no_href")
            .when(n < MIN_SEGMENTS, "too_few_segments")
            .when(~_segment(href, 1).isin(*DATASET_FILES), "not_dataset"))


def dataset_links(links: DataFrame) -> DataFrame:
    """Links to allowed dataset files, with location, snapshot_date, file and target."""
    href = F.col("href")
    kept = links.where(href.isNotNull() & link_class(href).isNull())
    return kept.select(
        "page_id", "pos", "href",
        _segment(href, 4).alias("location"),
        _segment(href, 3).alias("snapshot_date"),
        _segment(href, 1).alias("file"),
    ).withColumn("target", F.concat(F.col("snapshot_date").substr(1, 7), F.lit("/"),
                                    F.col("location"), F.lit("-"), F.col("file")))


def dataset_manifest(links: DataFrame) -> DataFrame:
    """One row per target: the winning link's href, parts, page_id and pos.

    ``min_by`` over (page_id, pos) is a partial aggregate, so a target linked from many pages
    is resolved map-side.
    """
    kept = dataset_links(links)
    won = (kept.groupBy("target")
           .agg(F.min_by(F.struct("href", "location", "snapshot_date", "file", "page_id", "pos"),
                         F.struct("page_id", "pos")).alias("_w")))
    return won.select("target", "_w.href", "_w.location", "_w.snapshot_date", "_w.file",
                      "_w.page_id", "_w.pos")


def link_anomalies(links: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every link that is not a target's winning link, with the first reason that applies."""
    reason = link_class(F.col("href"))
    rejected = (links.where(reason.isNotNull())
                .select("page_id", "pos", "href", reason.alias("reason"),
                        F.lit(None).cast("bigint").alias("winner_page_id"),
                        F.lit(None).cast("int").alias("winner_pos")))
    winners = manifest.select("target", F.col("page_id").alias("winner_page_id"),
                              F.col("pos").alias("winner_pos"))
    dup = (dataset_links(links).join(winners, "target")
           .where((F.col("page_id") != F.col("winner_page_id")) | (F.col("pos") != F.col("winner_pos")))
           .select("page_id", "pos", "href", F.lit("duplicate_target").alias("reason"),
                   "winner_page_id", "winner_pos"))
    return rejected.unionByName(dup)


def landed_status(manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """Per target: whether a landed file has exactly that path, its size and time, emptiness."""
    files = landed.select(F.col("path").alias("target"), "length", "modification_time")
    j = manifest.select("target", "file").join(files, "target", "left")
    hit = F.col("length").isNotNull() | F.col("modification_time").isNotNull()
    return j.select("target", "file", hit.alias("landed"), "length", "modification_time",
                    F.when(hit, F.col("length") == 0).alias("empty"))


def landing_zone_audit(manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """Landed files no target names; flags leftovers of interrupted transfers."""
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    orphans = landed.join(manifest.select(F.col("target").alias("path")), "path", "left_anti")
    return orphans.select("path", "length", "modification_time",
                          (name.startswith("_") | name.endswith(".tmp")).alias("temporary"))


def pending_downloads(manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """Targets not yet in the landing zone (empty or truncated files count as landed)."""
    return manifest.join(landed.select(F.col("path").alias("target")), "target", "left_anti")


def flat_downloads(links: DataFrame) -> DataFrame:
    """Every allowed link with the flat target ``<location>-<snapshot_date>-<file>``."""
    kept = dataset_links(links)
    return kept.select("page_id", "pos", "href",
                       F.concat_ws("-", "location", "snapshot_date", "file").alias("target"))


def snapshot_catalog(manifest: DataFrame) -> DataFrame:
    """Per (location, snapshot_date): targets offered, whether reviews are among them, latest."""
    g = manifest.groupBy("location", "snapshot_date").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.max(F.col("file") == "reviews.csv.gz").alias("has_reviews"))
    latest = F.max("snapshot_date").over(Window.partitionBy("location"))
    return g.withColumn("is_latest", F.col("snapshot_date") == latest)


def missing_quarter_snapshots(manifest: DataFrame) -> DataFrame:
    """Quarters between a location's first and last review snapshot that have none."""
    d = F.col("snapshot_date")
    day = F.when(d.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(d, "yyyy-MM-dd"))
    reviews = (manifest.where(F.col("file") == "reviews.csv.gz")
               .select("location", F.trunc(day, "quarter").alias("q")).where(F.col("q").isNotNull()))
    present = reviews.distinct()
    span = reviews.groupBy("location").agg(F.min("q").alias("lo"), F.max("q").alias("hi"))
    every = span.select("location", F.explode(
        F.sequence("lo", "hi", F.expr("INTERVAL 3 MONTHS"))).alias("q"))
    missing = every.join(present, ["location", "q"], "left_anti")
    return missing.select("location", quarter_label(F.col("q")).alias("quarter"))

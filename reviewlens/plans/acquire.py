"""Acquisition jobs: index pages to a manifest, and the manifest to the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import acquire as A
from reviewlens.sources import tables
from reviewlens.session import work_dir
from reviewlens.sources.fetch import fetch_and_record


def links(spark: SparkSession, root: str) -> DataFrame:
    return A.extract_links(tables.index_pages(spark, root))


def manifest(spark: SparkSession, root: str) -> DataFrame:
    return A.dataset_manifest(links(spark, root))


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    return links(spark, root)


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    return manifest(spark, root)


def link_anomalies(spark: SparkSession, root: str) -> DataFrame:
    all_links = links(spark, root)
    return A.link_anomalies(all_links, A.dataset_manifest(all_links))


def landed_status(spark: SparkSession, root: str) -> DataFrame:
    return A.landed_status(manifest(spark, root), tables.landed_files(spark, root))


def landing_zone_audit(spark: SparkSession, root: str) -> DataFrame:
    return A.landing_zone_audit(manifest(spark, root), tables.landed_files(spark, root))


def snapshot_catalog(spark: SparkSession, root: str) -> DataFrame:
    return A.snapshot_catalog(manifest(spark, root))


def missing_quarter_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return A.missing_quarter_snapshots(manifest(spark, root))


def pending(spark: SparkSession, root: str) -> DataFrame:
    return A.pending_downloads(manifest(spark, root), tables.landed_files(spark, root))


def fetch_pending(spark: SparkSession, root: str, landing_root: str | None = None, opener=None) -> DataFrame:
    """Fetch every pending target into the landing zone and return the stored status of each.

    Without ``landing_root`` the files go to a fresh folder under the session's shared folder.
    """
    return fetch_and_record(pending(spark, root), landing_root or work_dir(spark, "landing"),
                            work_dir(spark, "fetch_status"), opener)


def acquire_datasets(spark: SparkSession, root: str, landing_root: str | None = None, opener=None) -> DataFrame:
    """Fetch the manifest's targets that the landing zone lacks, and return those targets.

    A target that can't be fetched is recorded with its error and stays pending: a second run
    over the new landing listing returns only such targets.
    """
    fetch_pending(spark, root, landing_root, opener)
    return pending(spark, root)


def acquire_datasets_flat(spark: SparkSession, root: str, landing_root: str | None = None, opener=None) -> DataFrame:
    """Fetch every allowed link to its flat target, overwriting, and return the links.

    Several links may share a flat target. One task fetches them in (page_id, pos) order, so
    the last one is the file that remains.
    """
    rows = A.flat_downloads(links(spark, root))
    fetch_and_record(rows, landing_root or work_dir(spark, "landing"), work_dir(spark, "fetch_status"), opener, order=("page_id", "pos"))
    return rows

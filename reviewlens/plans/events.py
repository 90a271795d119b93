"""Market event jobs: parsing, the event table, end-of-day corrections and analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.joins import join_same
from reviewlens.operators import events as EV
from reviewlens.operators import market as M
from reviewlens.schemas import EVENTS
from reviewlens.session import store, work_dir
from reviewlens.sources import tables
from reviewlens.sources.text_files import read_text_lines


def _csv(spark: SparkSession, root: str) -> DataFrame:
    return tables.market_csv_lines(spark, root)


def _json(spark: SparkSession, root: str) -> DataFrame:
    return tables.market_json_lines(spark, root)


def ingest_events_rows(spark: SparkSession, root: str) -> DataFrame:
    """The thirteen-column event rows of every delivered line (not stored)."""
    return EV.ingest_events(_csv(spark, root), _json(spark, root))


def write_events(events: DataFrame, path: str) -> None:
    """Write the event table once, partitioned by record class, replacing what was there."""
    tables.write_partitioned(events, path, "partition", mode="overwrite")


def ingest_events(spark: SparkSession, root: str) -> DataFrame:
    """Normalise CSV and JSON lines into one table stored by class; return what was stored."""
    path = work_dir(spark, "events")
    write_events(ingest_events_rows(spark, root), path)
    return tables.read_partitioned(spark, path, EVENTS, "partition")


def parse_events_csv(spark: SparkSession, root: str) -> DataFrame:
    return EV.parse_events_csv(_csv(spark, root))


def parse_events_json(spark: SparkSession, root: str) -> DataFrame:
    return EV.parse_events_json(_json(spark, root))


def json_required_keys(spark: SparkSession, root: str) -> DataFrame:
    return EV.json_required_keys(_json(spark, root))


def event_quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    return EV.event_quarantine_report(EV.events_from_lines(_csv(spark, root), _json(spark, root)))


def latest_rows(spark: SparkSession, root: str) -> DataFrame:
    return EV.latest_event_versions(ingest_events_rows(spark, root))


def load_latest_events(latest: DataFrame, path: str) -> DataFrame:
    """Store the latest versions by trade_dt, replacing the earlier load of each day in ``latest``, and
    return the stored table."""
    tables.write_partitioned(latest, path, "trade_dt", mode="overwrite", only_touched=True)
    return tables.read_partitioned(latest.sparkSession, path, latest.schema, "trade_dt")


def latest_event_versions(spark: SparkSession, root: str) -> DataFrame:
    """End-of-day load of the latest version of every trade and quote."""
    return load_latest_events(latest_rows(spark, root), work_dir(spark, "latest_events"))


def delivered_events(spark: SparkSession, folder: str) -> DataFrame:
    """Event rows of the raw files under ``folder``/market/csv and /market/json, one per line, with
    ``file_path`` (from ``market`` on), ``line_no`` and the line itself as ``value``."""
    csv, json = (read_text_lines(spark, f"{folder}/market/{kind}", root=folder, line_end="\n").select("file_path", "line_no", "value")
                 for kind in ("csv", "json"))
    return EV.parse_events_csv(csv, keep=["value"]).unionByName(EV.parse_events_json(json, keep=["value"]))


def market_end_of_day(spark: SparkSession, folder: str, table_path: str) -> DataFrame:
    """End-of-day run over raw event files; returns what became of every delivered line.

    ``table_path``/bad_lines gets the lines that are no event, ``table_path``/events the version kept
    of each event, by trade_dt. Events of a day that were stored before take part, so corrections may
    come in a later delivery, and a run over the same files again stores the same rows.
    """
    delivered = store(delivered_events(spark, folder), "delivered-events")
    bad = delivered.where("partition = 'B'").select("file_path", "line_no", "value")
    tables.write_partitioned(bad.withColumn("delivery_day", F.get(F.split("file_path", "/"), 2)), f"{table_path}/bad_lines",
                             "delivery_day", mode="overwrite", only_touched=True)
    known = kept = EV.kept_events(delivered)
    if tables.exists(spark, f"{table_path}/events"):
        known = tables.read_partitioned(spark, f"{table_path}/events", kept.schema, "trade_dt")
        touched = kept.select("trade_dt").distinct()
        earlier = join_same(known, touched, ["trade_dt"], "left_semi").withColumn("partition", F.col("rec_type"))
        kept = EV.kept_events(delivered.drop("value").unionByName(earlier))
    kept = store(kept, "kept-events")  # the table can't be read while it is replaced
    tables.write_partitioned(kept, f"{table_path}/events", "trade_dt", mode="overwrite", only_touched=True)
    return EV.delivery_accounts(delivered, kept)


def _trades(spark: SparkSession, root: str) -> DataFrame:
    return M.valid_trades(latest_rows(spark, root))


def trade_summary_daily(spark: SparkSession, root: str) -> DataFrame:
    return M.trade_summary_daily(_trades(spark, root))


def trade_moving_average(spark: SparkSession, root: str) -> DataFrame:
    return M.trade_moving_average(M.valid_trades(store(latest_rows(spark, root))))


def trade_execution_quality(spark: SparkSession, root: str) -> DataFrame:
    return M.trade_execution_quality(store(latest_rows(spark, root)))


def restated_trade_figures(spark: SparkSession, root: str) -> DataFrame:
    return M.restated_trade_figures(store(ingest_events_rows(spark, root)))


def prior_day_close(spark: SparkSession, root: str) -> DataFrame:
    return M.prior_day_close(_trades(spark, root))


def quote_trade_context(spark: SparkSession, root: str) -> DataFrame:
    latest = store(latest_rows(spark, root))
    trades = M.valid_trades(latest)
    return M.quote_trade_context(M.quotes(latest), M.trade_moving_average(trades),
                                 M.daily_close(trades))


def bid_ask_spread_daily(spark: SparkSession, root: str) -> DataFrame:
    return M.bid_ask_spread_daily(M.quotes(latest_rows(spark, root)))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return M.late_arrivals(ingest_events_rows(spark, root))


def best_bid_offer_minute(spark: SparkSession, root: str) -> DataFrame:
    return M.best_bid_offer_minute(M.valid_quotes(latest_rows(spark, root)))


def approx_trade_price_median(spark: SparkSession, root: str) -> DataFrame:
    return M.approx_trade_price_quantiles(_trades(spark, root))

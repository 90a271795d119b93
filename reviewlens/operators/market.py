"""Trading analytics over the latest version of each trade and quote.

Per-symbol time-series work (moving averages, last-trade lookups) is the place where one
hot symbol could put a large share of all events into a single window partition. Those
operators split every (symbol, day) into fixed time chunks instead: a sliding window gets the
tail of the previous chunk as read-only context rows ("halo"), and an as-of lookup resolves
inside its chunk first and falls back to a small per-chunk summary. Both are exact, and the
largest task then holds one chunk of one symbol rather than a whole day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.joins import join_same
from reviewlens.functions.text import parse_utc_timestamp
from reviewlens.operators.events import latest_event_versions

DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER = r"^[+-]?[0-9]+$"
MICROS_PER_SECOND = 1_000_000


def as_decimal(text: Column) -> Column:
    """A decimal-number string as DOUBLE; NULL when the text is not a decimal number."""
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))


def as_integer(text: Column) -> Column:
    return F.when(text.rlike(INTEGER), text.try_cast("long"))


def valid_trades(latest: DataFrame) -> DataFrame:
    """Latest trades with a decimal price and an integer size, times parsed as UTC.

    Adds ``price``, ``size``, ``ts`` (event time), ``ts_us`` (its epoch microseconds) and
    ``seq`` (event_seq_nb as a number).
    """
    t = latest.where(F.col("rec_type") == "T")
    t = (t.withColumn("price", as_decimal(F.col("trade_pr")))
          .withColumn("size", as_integer(F.col("bid_size")))
          .where(F.col("price").isNotNull() & F.col("size").isNotNull()))
    return (t.withColumn("ts", parse_utc_timestamp(F.col("event_tm")))
             .withColumn("ts_us", F.unix_micros("ts"))
             .withColumn("seq", F.col("event_seq_nb").try_cast("long")))


def quotes(latest: DataFrame) -> DataFrame:
    """Latest quotes with numeric ``bid``/``ask`` (NULL when not decimal) and parsed times."""
    q = latest.where(F.col("rec_type") == "Q")
    return (q.withColumn("bid", as_decimal(F.col("bid_pr")))
             .withColumn("ask", as_decimal(F.col("ask_pr")))
             .withColumn("ts", parse_utc_timestamp(F.col("event_tm")))
             .withColumn("ts_us", F.unix_micros("ts"))
             .withColumn("seq", F.col("event_seq_nb").try_cast("long")))


def valid_quotes(latest: DataFrame) -> DataFrame:
    q = quotes(latest)
    return q.where(F.col("bid").isNotNull() & F.col("ask").isNotNull()
                   & (F.col("ask") >= F.col("bid")))


def trade_summary_daily(trades: DataFrame) -> DataFrame:
    """Per (trade_dt, symbol, exchange): count, volume, VWAP, high, low, open and close."""
    first_key = F.when(F.col("ts").isNotNull(), F.struct(F.col("ts"), F.col("seq")))  # untimed trades open no day
    g = trades.groupBy("trade_dt", "symbol", "exchange").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.sum("size").alias("volume"),
        F.sum(F.col("price") * F.col("size")).alias("_notional"),
        F.max("price").alias("high_pr"),
        F.min("price").alias("low_pr"),
        F.min_by("price", first_key).alias("open_pr"),
        F.max_by("price", first_key).alias("close_pr"))
    vwap = F.when(F.col("volume") != 0, F.col("_notional") / F.col("volume"))
    return g.select("trade_dt", "symbol", "exchange", "n_trades", "volume",
                    vwap.alias("vwap"), "high_pr", "low_pr", "open_pr", "close_pr")


def _chunk_of(ts_us: Column, chunk_us: int) -> Column:
    return F.floor(ts_us / F.lit(chunk_us)).cast("long")


def trade_moving_average(trades: DataFrame, minutes: int = 30, chunk_minutes: int = 60) -> DataFrame:
    """Per trade, the mean price of its symbol's trades that day over [t - minutes, t].

    The window is range-based on event time, so ties with the trade are included. Each
    (symbol, day) is split into ``chunk_minutes`` chunks; a trade in the last ``minutes`` of
    a chunk is also copied into the next chunk as context, so every window is complete inside
    one chunk. ``chunk_minutes`` must be at least ``minutes``.
    """
    if chunk_minutes < minutes:
        raise ValueError("chunk_minutes must be at least the window length")
    span_us = minutes * 60 * MICROS_PER_SECOND
    chunk_us = chunk_minutes * 60 * MICROS_PER_SECOND
    t = trades.where(F.col("ts_us").isNotNull()).withColumn("_chunk", _chunk_of(F.col("ts_us"), chunk_us))
    chunk_end = (F.col("_chunk") + 1) * F.lit(chunk_us)
    homes = F.when(F.col("ts_us") >= chunk_end - F.lit(span_us),
                   F.array(F.struct(F.col("_chunk").alias("c"), F.lit(False).alias("halo")),
                           F.struct((F.col("_chunk") + 1).alias("c"), F.lit(True).alias("halo")))
                   ).otherwise(F.array(F.struct(F.col("_chunk").alias("c"), F.lit(False).alias("halo"))))
    spread = t.withColumn("_home", F.explode(homes))
    # Each price is added at its time and taken off again just after the window: one running sum
    # then serves every trade, however many a busy symbol has. Decimals keep the sum from drifting;
    # the whole part and the rest of a price are summed apart, so that neither large nor small prices get lost.
    steps = spread.withColumn("_step", F.explode(F.array(F.lit(1), F.lit(-1)))).withColumn(
        "_at", F.when(F.col("_step") == 1, F.col("ts_us")).otherwise(F.col("ts_us") + span_us + 1))
    w = (Window.partitionBy("symbol", "trade_dt", F.col("_home.c"))
         .orderBy("_at").rangeBetween(Window.unboundedPreceding, 0))
    whole = F.col("price").try_cast("decimal(38,0)")
    rest = F.coalesce(F.col("price") - whole.cast("double"), F.lit(0.0)).cast("decimal(38,24)")
    total = sum(F.sum(F.when(F.col("_step") == 1, part).otherwise(-part)).over(w).cast("double") for part in (whole, rest))
    priced = F.sum(F.when(F.col("price").isNotNull(), F.col("_step"))).over(w)
    with_avg = (steps.withColumn("mov_avg_pr", F.when(priced > 0, total / priced))
                .where(~F.col("_home.halo") & (F.col("_step") == 1)))
    untimed = (trades.where(F.col("ts_us").isNull())
               .withColumn("mov_avg_pr", F.lit(None).cast("double")))
    cols = ["trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb",
            F.col("price").alias("trade_pr"), "mov_avg_pr"]
    return with_avg.select(*cols).unionByName(untimed.select(*cols))


def daily_close(trades: DataFrame) -> DataFrame:
    """Per (symbol, trade_dt): the close, the price of the latest trade over all exchanges."""
    last_key = F.struct(F.col("ts"), F.col("seq"), F.col("exchange"))
    return trades.groupBy("symbol", "trade_dt").agg(F.max_by("price", last_key).alias("close_pr"))


def prior_day_close(trades: DataFrame) -> DataFrame:
    """Each symbol's daily close and the change from the previous trading day's close.

    The close is a partial aggregate; only one row per symbol and day reaches the window.
    """
    closes = daily_close(trades)
    w = Window.partitionBy("symbol").orderBy("trade_dt")
    prior = F.lag("close_pr").over(w)
    return (closes.withColumn("prior_close", prior)
            .withColumn("change", F.col("close_pr") - F.col("prior_close"))
            .select("symbol", "trade_dt", "close_pr", "prior_close", "change"))


def _prior_close_by_day(closes: DataFrame, days: DataFrame) -> DataFrame:
    """For each (symbol, trade_dt) in ``days``, the close of the greatest earlier trading day."""
    marks = days.select("symbol", "trade_dt", F.lit(0).alias("_k"), F.lit(None).cast("double").alias("close_pr"))
    rows = closes.select("symbol", "trade_dt", F.lit(1).alias("_k"), "close_pr").unionByName(marks)
    w = (Window.partitionBy("symbol").orderBy("trade_dt", "_k")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn("prior_close", F.last("close_pr", ignorenulls=True).over(w))
            .where(F.col("_k") == 0).select("symbol", "trade_dt", "prior_close"))


def quote_trade_context(quote_rows: DataFrame, moving: DataFrame, closes: DataFrame,
                        chunk_minutes: int = 60) -> DataFrame:
    """Each quote with the last trade at or before it, that trade's moving average and the
    prior trading day's close.

    The last trade is an as-of lookup on (symbol, trade_dt) ordered by (event time, sequence,
    exchange). Quotes and trades are merged and scanned per time chunk; a quote with no trade
    earlier in its chunk takes the last trade of the nearest earlier chunk, found in a table
    with one row per (symbol, day, chunk).
    """
    chunk_us = chunk_minutes * 60 * MICROS_PER_SECOND
    tr = (moving.withColumn("ts_us", F.unix_micros(parse_utc_timestamp(F.col("event_tm"))))
          .withColumn("seq", F.col("event_seq_nb").try_cast("long"))
          .where(F.col("ts_us").isNotNull()))
    tr = tr.withColumn("_chunk", _chunk_of(F.col("ts_us"), chunk_us))
    q = quote_rows.withColumn("_chunk", _chunk_of(F.col("ts_us"), chunk_us))
    # Ordering key: time, then trades before quotes at the same time, then seq and exchange.
    trade_side = tr.select(
        "symbol", "trade_dt", "_chunk", "ts_us", F.lit(0).alias("_side"), "seq",
        F.col("exchange").alias("_ex"),
        F.struct(F.col("trade_pr").alias("p"), F.col("mov_avg_pr").alias("m")).alias("_trade"),
        F.lit(None).cast("struct<exchange:string,event_tm:string,event_seq_nb:string,bid:double,ask:double>").alias("_quote"))
    quote_side = q.select(
        "symbol", "trade_dt", "_chunk", "ts_us", F.lit(1).alias("_side"), "seq",
        F.col("exchange").alias("_ex"),
        F.lit(None).cast("struct<p:double,m:double>").alias("_trade"),
        F.struct("exchange", "event_tm", "event_seq_nb", "bid", "ask").alias("_quote"))
    merged = trade_side.unionByName(quote_side)
    w = (Window.partitionBy("symbol", "trade_dt", "_chunk")
         .orderBy(F.asc_nulls_first("ts_us"), "_side", "seq", "_ex")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = (merged.withColumn("_last", F.last("_trade", ignorenulls=True).over(w))
               .where((F.col("_side") == 1) & F.col("ts_us").isNotNull()))
    # Last trade of each chunk, then carried forward to later chunks of the same day.
    last_key = F.struct("ts_us", "seq", "exchange")
    chunk_last = (tr.groupBy("symbol", "trade_dt", "_chunk")
                  .agg(F.max_by(F.struct(F.col("trade_pr").alias("p"), F.col("mov_avg_pr").alias("m")),
                                last_key).alias("_chunk_last")))
    quote_chunks = q.select("symbol", "trade_dt", "_chunk").distinct()
    carry_rows = (chunk_last.select("symbol", "trade_dt", "_chunk", F.lit(1).alias("_k"), "_chunk_last")
                  .unionByName(quote_chunks.select("symbol", "trade_dt", "_chunk", F.lit(0).alias("_k"),
                                                   F.lit(None).cast("struct<p:double,m:double>").alias("_chunk_last"))))
    # A chunk's marker sorts before that chunk's own last trade, so it sees earlier chunks only.
    wc = (Window.partitionBy("symbol", "trade_dt").orderBy("_chunk", "_k")
          .rowsBetween(Window.unboundedPreceding, -1))
    carried = (carry_rows.withColumn("_before", F.last("_chunk_last", ignorenulls=True).over(wc))
               .where(F.col("_k") == 0).select("symbol", "trade_dt", "_chunk", "_before"))
    found = (join_same(scanned, carried, ["symbol", "trade_dt", "_chunk"], "left")
             .withColumn("_t", F.coalesce("_last", "_before")))
    # Quotes whose time does not parse have no earlier trade.
    untimed = (q.where(F.col("ts_us").isNull())
               .select("symbol", "trade_dt",
                       F.struct("exchange", "event_tm", "event_seq_nb", "bid", "ask").alias("_quote"),
                       F.lit(None).cast("struct<p:double,m:double>").alias("_t")))
    rows = found.select("symbol", "trade_dt", "_quote", "_t").unionByName(untimed)
    prior = _prior_close_by_day(closes, quote_rows.select("symbol", "trade_dt").distinct())
    out = join_same(rows, prior, ["symbol", "trade_dt"], "left")
    return out.select(
        "trade_dt", "symbol", F.col("_quote.exchange").alias("exchange"),
        F.col("_quote.event_tm").alias("event_tm"), F.col("_quote.event_seq_nb").alias("event_seq_nb"),
        F.col("_quote.bid").alias("bid_pr"), F.col("_quote.ask").alias("ask_pr"),
        F.col("_t.p").alias("last_trade_pr"), F.col("_t.m").alias("last_mov_avg_pr"),
        "prior_close",
        (F.col("_quote.bid") - F.col("prior_close")).alias("bid_move"),
        (F.col("_quote.ask") - F.col("prior_close")).alias("ask_move"))


def _quotes_in_force(trades: DataFrame, quote_rows: DataFrame, chunk_minutes: int) -> DataFrame:
    """Each trade (``symbol, trade_dt, ts_us, trade``) with the last quote of every exchange up to it.

    Exchanges that never quote the symbol that day give no row. Trades are copied to the exchanges
    that do, and both are scanned per exchange and time chunk; a trade without an earlier quote in its
    chunk takes the last one of an earlier chunk.
    """
    day, chunk_us = ["symbol", "trade_dt"], chunk_minutes * 60 * MICROS_PER_SECOND
    place = [*day, "exchange", "_chunk"]
    q = quote_rows.select(*place[:-1], _chunk_of(F.col("ts_us"), chunk_us).alias("_chunk"), "ts_us", "seq", F.struct("bid", "ask").alias("_quote"))
    marks = join_same(trades, q.select(*place[:-1]).distinct(), day).withColumn("_chunk", _chunk_of(F.col("ts_us"), chunk_us))
    rows = q.unionByName(marks, allowMissingColumns=True)
    upto = (Window.partitionBy(*place).orderBy("ts_us", F.col("trade").isNotNull(), "seq", "_quote")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = rows.withColumn("_quote", F.last("_quote", ignorenulls=True).over(upto)).where("trade is not null")
    # One row per chunk: its own last quote, and through the window that of the chunks before it.
    last = rows.groupBy(*place).agg(F.max(F.when(F.col("_quote").isNotNull(), F.struct("ts_us", "seq", "_quote"))).alias("_last"))
    before = Window.partitionBy(*place[:-1]).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(*place, F.last("_last", ignorenulls=True).over(before)["_quote"].alias("_before"))
    return join_same(found, carried, place).select(*day, "trade", F.coalesce("_quote", "_before").alias("quote"))


def trade_execution_quality(latest: DataFrame, chunk_minutes: int = 60) -> DataFrame:
    """Per (trade_dt, symbol): how far trades were priced from the best quotes in force.

    In force are each exchange's last quote at or before the trade. ``n_quoted`` trades had one,
    ``n_inside`` of them were priced between best bid and best ask. ``effective_spread`` is twice the
    distance from the middle of the two, weighted by trade size. Prices are compared as decimals of
    up to 20 digits before and 18 behind the point.
    """
    exact = lambda text: F.when(text.rlike(DECIMAL), text.try_cast("decimal(38,18)"))
    valid = valid_trades(latest).where("ts_us is not null").withColumn("id", F.struct("exchange", "event_tm", "event_seq_nb"))
    trades = valid.select("symbol", "trade_dt", "ts_us", F.struct("id", exact(F.col("trade_pr")).alias("price"), "size").alias("trade"))
    quoted = (quotes(latest).withColumn("bid", exact(F.col("bid_pr"))).withColumn("ask", exact(F.col("ask_pr")))
              .where("bid is not null and ask is not null and ts_us is not null"))
    best = (_quotes_in_force(trades, quoted, chunk_minutes).where("quote is not null").groupBy("symbol", "trade_dt", "trade")
            .agg(F.max("quote.bid").alias("bid"), F.min("quote.ask").alias("ask")))
    price, size = F.col("trade.price"), F.col("trade.size")
    apart = F.abs((price - F.col("bid")).cast("double") + (price - F.col("ask")).cast("double"))
    rated = best.groupBy("trade_dt", "symbol").agg(
        F.count("*").alias("n_quoted"), F.count(F.when((F.col("bid") <= price) & (price <= F.col("ask")), 1)).alias("n_inside"),
        F.sum(apart * size).alias("_paid"), F.sum(size).alias("_size"))
    counts = valid.groupBy("trade_dt", "symbol").agg(F.count("*").alias("n_trades"))
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return (join_same(counts, rated, ["trade_dt", "symbol"], "left")
            .select("trade_dt", "symbol", "n_trades", zero("n_quoted"), zero("n_inside"),
                    F.when(F.col("_size") != 0, F.col("_paid") / F.col("_size")).alias("effective_spread")))


def restated_trade_figures(events: DataFrame, published_at: str = " 17:00") -> DataFrame:
    """Daily trading figures that differ between their publication and now.

    Published figures know the versions that had arrived, as text, before their trade_dt followed by
    ``published_at``; so later lines never change them. One row per (trade_dt, symbol, exchange) with a
    difference in number of trades, volume, turnover or close; a side without a valid trade is NULL.
    """
    names, key = ["trades", "volume", "turnover", "close"], ["trade_dt", "symbol", "exchange"]

    def figures(rows: DataFrame, prefix: str) -> DataFrame:
        trades = valid_trades(latest_event_versions(rows)).withColumn("exact", F.col("trade_pr").try_cast("decimal(38,10)"))
        last = F.when(F.col("ts").isNotNull(), F.struct("ts", "seq"))
        return trades.groupBy(*key).agg(F.count("*").alias(f"{prefix}trades"), F.sum("size").alias(f"{prefix}volume"),
                                        F.sum(F.col("exact") * F.col("size").cast("decimal(18,0)")).alias(f"{prefix}turnover"),
                                        F.max_by("exact", last).alias(f"{prefix}close"))

    known = events.where(F.col("arrival_tm") < F.concat("trade_dt", F.lit(published_at)))
    # Both sets as rows of one table: grouping treats NULL keys alike, which a full join would not.
    both = figures(known, "published_").unionByName(figures(events, "final_"), allowMissingColumns=True)
    columns = [f"{prefix}{name}" for name in names for prefix in ("published_", "final_")]
    joined = both.groupBy(*key).agg(*[F.max(c).alias(c) for c in columns])
    same = [F.col(f"published_{name}").eqNullSafe(F.col(f"final_{name}")) for name in names]
    return joined.where(~(same[0] & same[1] & same[2] & same[3])).select(*key, *[
        F.col(c).cast("double" if c.endswith(("turnover", "close")) else "long").alias(c) for c in columns])


def bid_ask_spread_daily(quote_rows: DataFrame) -> DataFrame:
    """Per (trade_dt, symbol, exchange): quotes, valid quotes, mean and widest spread, mean mid."""
    valid = F.col("bid").isNotNull() & F.col("ask").isNotNull() & (F.col("ask") >= F.col("bid"))
    spread = F.when(valid, F.col("ask") - F.col("bid"))
    mid = F.when(valid, (F.col("bid") + F.col("ask")) / 2)
    return quote_rows.groupBy("trade_dt", "symbol", "exchange").agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.count(F.when(valid, 1)).alias("n_valid"),
        F.avg(spread).alias("mean_spread"),
        F.max(spread).alias("max_spread"),
        F.avg(mid).alias("mean_mid"))


def late_arrivals(events: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per (trade_dt, exchange, rec_type): rows, rows delayed over the limit, longest delay."""
    e = events.where(F.col("partition").isin("T", "Q"))
    delay = ((F.unix_micros(parse_utc_timestamp(F.col("arrival_tm")))
              - F.unix_micros(parse_utc_timestamp(F.col("event_tm")))) / F.lit(float(MICROS_PER_SECOND)))
    e = e.withColumn("_delay", delay)
    return e.groupBy("trade_dt", "exchange", "rec_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("_delay") > late_seconds, 1)).alias("n_late"),
        F.max("_delay").alias("max_delay_seconds"))


def best_bid_offer_minute(valid_quote_rows: DataFrame) -> DataFrame:
    """Per (symbol, minute): best bid and offer across exchanges, where quoted, and crossing."""
    q = valid_quote_rows.where(F.col("ts").isNotNull()).withColumn("minute", F.date_trunc("minute", "ts"))
    g = q.groupBy("symbol", "minute").agg(
        F.max("bid").alias("best_bid"),
        F.min_by("exchange", F.struct(-F.col("bid"), F.col("exchange"))).alias("bid_exchange"),
        F.min("ask").alias("best_ask"),
        F.min_by("exchange", F.struct(F.col("ask"), F.col("exchange"))).alias("ask_exchange"))
    return g.withColumn("crossed", F.col("best_bid") > F.col("best_ask"))


def approx_trade_price_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per (symbol, trade_dt): exact count and approximate quartiles of the trade price.

    ``percentile_approx`` keeps a mergeable sketch per group, so the hot symbol is summarised
    map-side; with ``accuracy`` 10,000 the rank error is at most 0.01% of the group size.
    """
    g = trades.groupBy("symbol", "trade_dt").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return g.select("symbol", "trade_dt", "n_trades", F.col("_q")[0].alias("p25"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))

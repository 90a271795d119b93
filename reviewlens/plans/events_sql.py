"""Reference SQL (DuckDB dialect) for the market event jobs, over the raw line tables."""

# Parsed CSV and JSON lines, the event table and its latest versions. A WITH-list fragment.
EVENTS_CTE = r"""
csv_split AS (
  SELECT file_path, line_no, f,
         CASE WHEN f[3] = 'T' AND len(f) >= 9 THEN 'T'
              WHEN f[3] = 'Q' AND len(f) >= 11 THEN 'Q' ELSE 'B' END AS cls
  FROM (SELECT file_path, line_no, string_split(value, ',') AS f FROM market_csv_lines)
),
csv_events AS (
  SELECT file_path, line_no,
         CASE WHEN cls <> 'B' THEN f[1] END AS trade_dt,
         CASE WHEN cls <> 'B' THEN f[3] END AS rec_type,
         CASE WHEN cls <> 'B' THEN f[4] END AS symbol,
         CASE WHEN cls <> 'B' THEN f[7] END AS exchange,
         CASE WHEN cls <> 'B' THEN f[5] END AS event_tm,
         CASE WHEN cls <> 'B' THEN f[6] END AS event_seq_nb,
         CASE WHEN cls <> 'B' THEN f[2] END AS arrival_tm,
         CASE WHEN cls = 'T' THEN f[8] END AS trade_pr,
         CASE WHEN cls = 'Q' THEN f[8] END AS bid_pr,
         CASE WHEN cls <> 'B' THEN f[9] END AS bid_size,
         CASE WHEN cls = 'Q' THEN f[10] END AS ask_pr,
         CASE WHEN cls = 'Q' THEN f[11] END AS ask_size,
         cls AS partition
  FROM csv_split
),
json_valid_lines AS (
  SELECT file_path, line_no, raw, coalesce(json_valid(raw), false) AS parses
  FROM (SELECT file_path, line_no, value AS raw FROM market_json_lines)
),
json_checked AS (
  SELECT file_path, line_no, valid, CASE WHEN valid THEN raw END AS value
  FROM (SELECT *, parses AND coalesce(json_type(CASE WHEN parses THEN raw END) = 'OBJECT', false) AS valid
        FROM json_valid_lines)
),
json_kv AS (
  SELECT c.file_path, c.line_no, e.key, e.value ->> '$' AS v, e.id
  FROM json_checked c, json_each(c.value) e WHERE c.valid
),
json_last AS (
  -- A repeated key keeps its last value.
  SELECT file_path, line_no,
         arg_max_null(v, id) FILTER (WHERE key = 'execution_id') AS j_execution_id,
         arg_max_null(v, id) FILTER (WHERE key = 'trade_dt') AS j_trade_dt,
         arg_max_null(v, id) FILTER (WHERE key = 'event_type') AS j_event_type,
         arg_max_null(v, id) FILTER (WHERE key = 'symbol') AS j_symbol,
         arg_max_null(v, id) FILTER (WHERE key = 'exchange') AS j_exchange,
         arg_max_null(v, id) FILTER (WHERE key = 'event_tm') AS j_event_tm,
         arg_max_null(v, id) FILTER (WHERE key = 'event_seq_nb') AS j_event_seq_nb,
         arg_max_null(v, id) FILTER (WHERE key = 'file_tm') AS j_file_tm,
         arg_max_null(v, id) FILTER (WHERE key = 'price') AS j_price,
         arg_max_null(v, id) FILTER (WHERE key = 'size') AS j_size,
         arg_max_null(v, id) FILTER (WHERE key = 'bid_pr') AS j_bid_pr,
         arg_max_null(v, id) FILTER (WHERE key = 'bid_size') AS j_bid_size,
         arg_max_null(v, id) FILTER (WHERE key = 'ask_pr') AS j_ask_pr,
         arg_max_null(v, id) FILTER (WHERE key = 'ask_size') AS j_ask_size
  FROM json_kv GROUP BY file_path, line_no
),
json_split AS (
  SELECT c.file_path, c.line_no, l.*,
         CASE WHEN l.j_event_type = 'T'
                   AND len(list_filter(['execution_id', 'trade_dt', 'event_type', 'symbol', 'exchange',
                                        'event_tm', 'event_seq_nb', 'file_tm', 'price', 'size'],
                                       lambda x: NOT list_contains(json_keys(c.value), x))) = 0 THEN 'T'
              WHEN l.j_event_type = 'Q'
                   AND len(list_filter(['trade_dt', 'event_type', 'symbol', 'exchange', 'event_tm',
                                        'event_seq_nb', 'file_tm', 'bid_pr', 'bid_size', 'ask_pr', 'ask_size'],
                                       lambda x: NOT list_contains(json_keys(c.value), x))) = 0 THEN 'Q'
              ELSE 'B' END AS cls
  FROM json_checked c LEFT JOIN json_last l USING (file_path, line_no)
),
json_events AS (
  SELECT file_path, line_no,
         CASE WHEN cls <> 'B' THEN j_trade_dt END AS trade_dt,
         CASE WHEN cls <> 'B' THEN j_event_type END AS rec_type,
         CASE WHEN cls <> 'B' THEN j_symbol END AS symbol,
         CASE WHEN cls <> 'B' THEN j_exchange END AS exchange,
         CASE WHEN cls <> 'B' THEN j_event_tm END AS event_tm,
         CASE WHEN cls <> 'B' THEN j_event_seq_nb END AS event_seq_nb,
         CASE WHEN cls <> 'B' THEN j_file_tm END AS arrival_tm,
         CASE WHEN cls = 'T' THEN j_price END AS trade_pr,
         CASE WHEN cls = 'Q' THEN j_bid_pr END AS bid_pr,
         CASE WHEN cls = 'T' THEN j_size WHEN cls = 'Q' THEN j_bid_size END AS bid_size,
         CASE WHEN cls = 'Q' THEN j_ask_pr END AS ask_pr,
         CASE WHEN cls = 'Q' THEN j_ask_size END AS ask_size,
         cls AS partition
  FROM json_split
),
all_events AS (SELECT * FROM csv_events UNION ALL SELECT * FROM json_events),
events AS (SELECT * EXCLUDE (file_path, line_no) FROM all_events),
latest AS (
  SELECT * EXCLUDE (rn, partition) FROM (
    SELECT *,
           row_number() OVER (PARTITION BY trade_dt, rec_type, symbol, exchange, event_tm, event_seq_nb
                              ORDER BY arrival_tm DESC NULLS LAST, trade_pr DESC NULLS LAST,
                                       bid_pr DESC NULLS LAST, bid_size DESC NULLS LAST,
                                       ask_pr DESC NULLS LAST, ask_size DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY trade_dt, rec_type, symbol, exchange, event_tm, event_seq_nb) AS n_rows
    FROM events WHERE partition IN ('T', 'Q'))
  WHERE rn = 1
),
trades AS (
  SELECT *, CAST(trade_pr AS DOUBLE) AS price, CAST(bid_size AS BIGINT) AS size,
         try_strptime(event_tm, '%Y-%m-%d %H:%M:%S.%g') AS ts,
         TRY_CAST(event_seq_nb AS BIGINT) AS seq
  FROM latest
  WHERE rec_type = 'T'
    AND regexp_full_match(trade_pr, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    AND regexp_full_match(bid_size, '[+-]?[0-9]+')
),
quotes AS (
  SELECT *,
         CASE WHEN regexp_full_match(bid_pr, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(bid_pr AS DOUBLE) END AS bid,
         CASE WHEN regexp_full_match(ask_pr, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(ask_pr AS DOUBLE) END AS ask,
         try_strptime(event_tm, '%Y-%m-%d %H:%M:%S.%g') AS ts,
         TRY_CAST(event_seq_nb AS BIGINT) AS seq
  FROM latest WHERE rec_type = 'Q'
),
closes AS (
  SELECT symbol, trade_dt,
         first(price ORDER BY ts DESC NULLS LAST, seq DESC NULLS LAST, exchange DESC NULLS LAST) AS close_pr
  FROM trades GROUP BY symbol, trade_dt
)
"""

PARSE_EVENTS_CSV_SQL = "WITH " + EVENTS_CTE + "SELECT * FROM csv_events"

PARSE_EVENTS_JSON_SQL = "WITH " + EVENTS_CTE + "SELECT * FROM json_events"

INGEST_EVENTS_SQL = "WITH " + EVENTS_CTE + "SELECT * FROM events"

JSON_REQUIRED_KEYS_SQL = "WITH " + EVENTS_CTE + r"""
SELECT file_path, line_no, valid,
       CASE WHEN valid AND json_type(value, '$.event_type') = 'VARCHAR'
            THEN json_extract_string(value, '$.event_type') END AS event_type,
       CASE WHEN valid AND json_extract_string(value, '$.event_type') = 'T'
                 AND json_type(value, '$.event_type') = 'VARCHAR'
            THEN list_sort(list_filter(['execution_id', 'trade_dt', 'event_type', 'symbol', 'exchange',
                                        'event_tm', 'event_seq_nb', 'file_tm', 'price', 'size'],
                                       lambda x: NOT list_contains(json_keys(value), x)))
            WHEN valid AND json_extract_string(value, '$.event_type') = 'Q'
                 AND json_type(value, '$.event_type') = 'VARCHAR'
            THEN list_sort(list_filter(['trade_dt', 'event_type', 'symbol', 'exchange', 'event_tm',
                                        'event_seq_nb', 'file_tm', 'bid_pr', 'bid_size', 'ask_pr', 'ask_size'],
                                       lambda x: NOT list_contains(json_keys(value), x)))
       END AS missing
FROM json_checked
"""

EVENT_QUARANTINE_REPORT_SQL = "WITH " + EVENTS_CTE + r"""
SELECT file_path, count(*) AS n_lines,
       count(*) FILTER (WHERE partition = 'T') AS n_trades,
       count(*) FILTER (WHERE partition = 'Q') AS n_quotes,
       count(*) FILTER (WHERE partition = 'B') AS n_bad
FROM all_events GROUP BY file_path
"""

LATEST_EVENT_VERSIONS_SQL = "WITH " + EVENTS_CTE + r"""
SELECT trade_dt, rec_type, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr,
       bid_pr, bid_size, ask_pr, ask_size, n_rows
FROM latest
"""

TRADE_SUMMARY_DAILY_SQL = "WITH " + EVENTS_CTE + r"""
SELECT trade_dt, symbol, exchange, count(*) AS n_trades, sum(size) AS volume,
       CASE WHEN sum(size) <> 0 THEN sum(price * size) / sum(size) END AS vwap,
       max(price) AS high_pr, min(price) AS low_pr,
       first(price ORDER BY ts ASC NULLS FIRST, seq ASC NULLS FIRST) AS open_pr,
       first(price ORDER BY ts DESC NULLS LAST, seq DESC NULLS LAST) AS close_pr
FROM trades GROUP BY trade_dt, symbol, exchange
"""

TRADE_MOVING_AVERAGE_SQL = "WITH " + EVENTS_CTE + r"""
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, price AS trade_pr,
       CASE WHEN ts IS NOT NULL THEN
         avg(price) OVER (PARTITION BY symbol, trade_dt, ts IS NULL ORDER BY ts
                          RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND CURRENT ROW) END AS mov_avg_pr
FROM trades
"""

PRIOR_DAY_CLOSE_SQL = "WITH " + EVENTS_CTE + r"""
SELECT symbol, trade_dt, close_pr,
       lag(close_pr) OVER (PARTITION BY symbol ORDER BY trade_dt) AS prior_close,
       close_pr - lag(close_pr) OVER (PARTITION BY symbol ORDER BY trade_dt) AS change
FROM closes
"""

QUOTE_TRADE_CONTEXT_SQL = "WITH " + EVENTS_CTE + r""",
moving AS (
  SELECT *, avg(price) OVER (PARTITION BY symbol, trade_dt ORDER BY ts
                             RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND CURRENT ROW) AS mov_avg_pr
  FROM trades WHERE ts IS NOT NULL
),
ctx AS (
  SELECT q.trade_dt, q.symbol, q.exchange, q.event_tm, q.event_seq_nb, q.bid AS bid_pr, q.ask AS ask_pr,
         (SELECT {'p': m.price, 'm': m.mov_avg_pr} FROM moving m
           WHERE m.symbol = q.symbol AND m.trade_dt = q.trade_dt AND m.ts <= q.ts
           ORDER BY m.ts DESC, m.seq DESC NULLS LAST, m.exchange DESC LIMIT 1) AS t,
         (SELECT c.close_pr FROM closes c WHERE c.symbol = q.symbol AND c.trade_dt < q.trade_dt
           ORDER BY c.trade_dt DESC LIMIT 1) AS prior_close
  FROM quotes q
)
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, bid_pr, ask_pr,
       t.p AS last_trade_pr, t.m AS last_mov_avg_pr, prior_close,
       bid_pr - prior_close AS bid_move, ask_pr - prior_close AS ask_move
FROM ctx
"""

BID_ASK_SPREAD_DAILY_SQL = "WITH " + EVENTS_CTE + r"""
SELECT trade_dt, symbol, exchange, count(*) AS n_quotes,
       count(*) FILTER (WHERE bid IS NOT NULL AND ask IS NOT NULL AND ask >= bid) AS n_valid,
       avg(ask - bid) FILTER (WHERE bid IS NOT NULL AND ask IS NOT NULL AND ask >= bid) AS mean_spread,
       max(ask - bid) FILTER (WHERE bid IS NOT NULL AND ask IS NOT NULL AND ask >= bid) AS max_spread,
       avg((bid + ask) / 2) FILTER (WHERE bid IS NOT NULL AND ask IS NOT NULL AND ask >= bid) AS mean_mid
FROM quotes GROUP BY trade_dt, symbol, exchange
"""

LATE_ARRIVALS_SQL = "WITH " + EVENTS_CTE + r""",
d AS (
  SELECT trade_dt, exchange, rec_type,
         (epoch_us(try_strptime(arrival_tm, '%Y-%m-%d %H:%M:%S.%g'))
          - epoch_us(try_strptime(event_tm, '%Y-%m-%d %H:%M:%S.%g'))) / 1e6 AS delay
  FROM events WHERE partition IN ('T', 'Q')
)
SELECT trade_dt, exchange, rec_type, count(*) AS n_rows,
       count(*) FILTER (WHERE delay > 3600) AS n_late, max(delay) AS max_delay_seconds
FROM d GROUP BY trade_dt, exchange, rec_type
"""

BEST_BID_OFFER_MINUTE_SQL = "WITH " + EVENTS_CTE + r""",
v AS (SELECT symbol, exchange, bid, ask, date_trunc('minute', ts) AS minute FROM quotes
      WHERE bid IS NOT NULL AND ask IS NOT NULL AND ask >= bid AND ts IS NOT NULL),
b AS (SELECT symbol, minute, max(bid) AS best_bid, min(ask) AS best_ask FROM v GROUP BY symbol, minute)
SELECT b.symbol, b.minute, b.best_bid,
       (SELECT min(exchange) FROM v WHERE v.symbol = b.symbol AND v.minute = b.minute AND v.bid = b.best_bid) AS bid_exchange,
       b.best_ask,
       (SELECT min(exchange) FROM v WHERE v.symbol = b.symbol AND v.minute = b.minute AND v.ask = b.best_ask) AS ask_exchange,
       b.best_bid > b.best_ask AS crossed
FROM b
"""

"""Trade and quote records delivered as headerless CSV lines and as JSON lines.

Both forms become one thirteen-column table of strings. Records that are not a complete trade
or quote are kept with twelve NULLs and class 'B' instead of being dropped, so every delivered
line is accounted for. Parsing is done with built-in expressions (``split``, ``from_json``,
``json_object_keys``), so it runs inside the JVM with code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.schemas import EVENT_COLUMNS

DATA_COLUMNS = EVENT_COLUMNS[:-1]          # the twelve columns that are NULL for class 'B'
EVENT_KEY = ["trade_dt", "rec_type", "symbol", "exchange", "event_tm", "event_seq_nb"]

# Keys a JSON trade and a JSON quote must carry (a key whose value is null counts).
TRADE_KEYS = ["execution_id", "trade_dt", "event_type", "symbol", "exchange", "event_tm",
              "event_seq_nb", "file_tm", "price", "size"]
QUOTE_KEYS = ["trade_dt", "event_type", "symbol", "exchange", "event_tm", "event_seq_nb",
              "file_tm", "bid_pr", "bid_size", "ask_pr", "ask_size"]

_CORRUPT = "_corrupt_record"
_JSON_FIELDS = sorted(set(TRADE_KEYS) | set(QUOTE_KEYS))
_JSON_SCHEMA = T.StructType([T.StructField(k, T.StringType(), True) for k in _JSON_FIELDS]
                            + [T.StructField(_CORRUPT, T.StringType(), True)])
_TYPED_SCHEMA = T.StructType([T.StructField(k, T.VariantType(), True) for k in _JSON_FIELDS])
# How a floating-point number below 0.001 or from 10 million on reads as text: sign, digits, exponent.
_EXPONENT = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}


def _classified(cls: Column, values: dict[str, Column]) -> list[Column]:
    """The twelve data columns (NULL unless the class is T or Q) and ``partition``."""
    good = cls != F.lit("B")
    out = []
    for name in DATA_COLUMNS:
        v = values.get(name)
        out.append((F.when(good, v) if v is not None else F.lit(None).cast("string")).alias(name))
    out.append(cls.alias("partition"))
    return out


def parse_events_csv(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """CSV lines to ``file_path, line_no``, the columns in ``keep`` and the thirteen event columns.

    Field 2 decides: 'T' with at least 9 fields is a trade, 'Q' with at least 11 a quote;
    further fields are ignored and anything else is class 'B'. Text is kept as delivered.
    """
    f = F.split(F.col("value"), ",")
    n = F.size(f)
    kind = F.get(f, 2)
    is_trade = (kind == F.lit("T")) & (n >= 9)
    is_quote = (kind == F.lit("Q")) & (n >= 11)
    cls = F.when(is_trade, "T").when(is_quote, "Q").otherwise("B")
    values = {
        "trade_dt": F.get(f, 0), "arrival_tm": F.get(f, 1), "rec_type": kind,
        "symbol": F.get(f, 3), "event_tm": F.get(f, 4), "event_seq_nb": F.get(f, 5),
        "exchange": F.get(f, 6),
        "trade_pr": F.when(is_trade, F.get(f, 7)),
        "bid_pr": F.when(is_quote, F.get(f, 7)),
        "bid_size": F.get(f, 8),
        "ask_pr": F.when(is_quote, F.get(f, 9)),
        "ask_size": F.when(is_quote, F.get(f, 10)),
    }
    return lines.select("file_path", "line_no", *(keep or []), *_classified(cls, values))


def _without_exponent(number: Column) -> Column:
    """A number's text such as '1.25E-5' or '1.25E7' written out with a point."""
    sign, first, rest = (F.regexp_extract(number, _EXPONENT, i) for i in (1, 2, 3))
    power = F.regexp_extract(number, _EXPONENT, 4).try_cast("int")
    digits = F.concat(first, F.regexp_replace(rest, "0+$", ""))
    padded = F.rpad(digits, F.greatest(power + 1, F.length(digits)), "0")
    fraction = padded.substr(power + 2, F.length(padded))
    large = F.concat(padded.substr(F.lit(1), power + 1), F.lit("."), F.when(fraction == "", "0").otherwise(fraction))
    return F.concat(sign, F.when(power < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)).otherwise(large))


def _is_text(value: Column, key: str) -> Column:
    """Whether the last value of ``key`` in a JSON line is a string."""
    return F.schema_of_variant(F.from_json(value, _TYPED_SCHEMA, _JSON_OPTIONS)[key]) == "STRING"


def json_fields(value: Column) -> tuple[dict[str, Column], Column, Column]:
    """Parse one JSON line: (text of each field, key array, valid flag).

    A line is valid when it is one strict JSON object: double-quoted names and strings, no
    NaN, no leading zeros, nothing after the closing brace. A repeated key keeps its last
    value; numbers read as text are rendered as shortest decimals with a point, never with an
    exponent ('10.50' -> '10.5').
    """
    rec = F.from_json(value, _JSON_SCHEMA, _JSON_OPTIONS)
    keys = F.json_object_keys(value)
    # As the only element of an array the line can hold neither a second object nor other text.
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    valid = (rec.isNotNull() & rec[_CORRUPT].isNull() & keys.isNotNull()
             & value.rlike(r"\}\s*$") & alone)
    texts = {key: F.when(rec[key].rlike(_EXPONENT) & ~_is_text(value, key), _without_exponent(rec[key])).otherwise(rec[key])
             for key in _JSON_FIELDS}
    return texts, keys, F.coalesce(valid, F.lit(False))


def _missing(required: list[str], keys: Column) -> Column:
    return F.array_sort(F.array_except(F.array(*[F.lit(k) for k in required]), keys))


def parse_events_json(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """JSON lines to ``file_path, line_no``, the columns in ``keep`` and the thirteen event columns.

    ``event_type`` 'T' needs every trade key and 'Q' every quote key; the trade's ``size``
    goes to ``bid_size``. Anything else is class 'B' with twelve NULLs.
    """
    rec, keys, valid = json_fields(F.col("value"))
    etype = rec["event_type"]
    is_trade = valid & (etype == F.lit("T")) & (F.size(_missing(TRADE_KEYS, keys)) == 0)
    is_quote = valid & (etype == F.lit("Q")) & (F.size(_missing(QUOTE_KEYS, keys)) == 0)
    cls = F.when(is_trade, "T").when(is_quote, "Q").otherwise("B")
    values = {
        "trade_dt": rec["trade_dt"], "rec_type": etype, "symbol": rec["symbol"],
        "exchange": rec["exchange"], "event_tm": rec["event_tm"],
        "event_seq_nb": rec["event_seq_nb"], "arrival_tm": rec["file_tm"],
        "trade_pr": F.when(is_trade, rec["price"]),
        "bid_pr": F.when(is_quote, rec["bid_pr"]),
        "bid_size": F.when(is_trade, rec["size"]).otherwise(rec["bid_size"]),
        "ask_pr": F.when(is_quote, rec["ask_pr"]),
        "ask_size": F.when(is_quote, rec["ask_size"]),
    }
    return lines.select("file_path", "line_no", *(keep or []), *_classified(cls, values))


def json_required_keys(lines: DataFrame) -> DataFrame:
    """Per JSON line: strict validity, its string event_type and the required keys it lacks."""
    rec, keys, valid = json_fields(F.col("value"))
    etype = F.when(valid & _is_text(F.col("value"), "event_type"), rec["event_type"])
    missing = (F.when(valid & (etype == "T"), _missing(TRADE_KEYS, keys))
               .when(valid & (etype == "Q"), _missing(QUOTE_KEYS, keys)))
    return lines.select("file_path", "line_no", valid.alias("valid"),
                        etype.alias("event_type"), missing.alias("missing"))


def events_from_lines(csv_lines: DataFrame, json_lines: DataFrame) -> DataFrame:
    """All delivered lines of both forms as event rows with file_path and line_no."""
    return parse_events_csv(csv_lines).unionByName(parse_events_json(json_lines))


def ingest_events(csv_lines: DataFrame, json_lines: DataFrame) -> DataFrame:
    """The thirteen-column event table: one row per delivered line, repeats kept."""
    return events_from_lines(csv_lines, json_lines).select(*EVENT_COLUMNS)


def event_quarantine_report(events_with_files: DataFrame) -> DataFrame:
    """Per delivered file: lines and how many were trades, quotes and bad records."""
    p = F.col("partition")
    return events_with_files.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(p == "T", 1)).alias("n_trades"),
        F.count(F.when(p == "Q", 1)).alias("n_quotes"),
        F.count(F.when(p == "B", 1)).alias("n_bad"))


def latest_event_versions(events: DataFrame) -> DataFrame:
    """Keep the latest delivered version of each trade or quote.

    The key is (trade_dt, rec_type, symbol, exchange, event_tm, event_seq_nb) with NULL equal
    to NULL. The latest version has the greatest arrival_tm; ties go to the greatest
    (trade_pr, bid_pr, bid_size, ask_pr, ask_size), NULL smallest. A single ``max`` over a
    struct does this with a map-side partial aggregate, so a hot symbol never lands whole in
    one task.
    """
    order = ["arrival_tm", "trade_pr", "bid_pr", "bid_size", "ask_pr", "ask_size"]
    latest = (events.where(F.col("partition").isin("T", "Q"))
              .groupBy(*EVENT_KEY)
              .agg(F.max(F.struct(*order)).alias("_v"), F.count(F.lit(1)).alias("n_rows")))
    return latest.select(*EVENT_KEY, *[F.col("_v")[c].alias(c) for c in order], "n_rows")


def kept_events(events_with_files: DataFrame) -> DataFrame:
    """The line that each trade or quote is kept from, with its event columns.

    The version is the one that :func:`latest_event_versions` keeps; of several lines with that
    version, the one with the smallest (file_path, line_no). Both steps reduce rows before they move.
    """
    version = ["arrival_tm", "trade_pr", "bid_pr", "bid_size", "ask_pr", "ask_size"]
    rows = (events_with_files.where(F.col("partition").isin("T", "Q")).groupBy(*EVENT_KEY, *version)
            .agg(F.min(F.struct("file_path", "line_no")).alias("place")))
    kept = rows.groupBy(*EVENT_KEY).agg(F.max(F.struct(*version, "place")).alias("v"))
    return kept.select(*EVENT_KEY, *[F.col(f"v.{c}") for c in version], "v.place.*")


def delivery_accounts(events_with_files: DataFrame, kept: DataFrame) -> DataFrame:
    """Per delivery day and exchange of the file paths, what became of every delivered line."""
    segment = lambda n: F.get(F.split("file_path", "/"), n - 1)
    place = [segment(3).alias("delivery_day"), segment(4).alias("exchange")]
    kind = F.col("partition")
    files = events_with_files.groupBy("file_path").agg(F.count("*").alias("n_lines"), F.count(F.when(kind == "B", 1)).alias("n_bad"))
    from_files = kept.groupBy("file_path").agg(F.count(F.when(F.col("rec_type") == "T", 1)).alias("n_trades"),
                                               F.count(F.when(F.col("rec_type") == "Q", 1)).alias("n_quotes"))
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_lines", "n_bad", "n_trades", "n_quotes")]
    return (files.join(from_files, "file_path", "left").groupBy(*place).agg(F.count("*").alias("n_files"), *sums)
            .withColumn("n_superseded", F.expr("n_lines - n_bad - n_trades - n_quotes")))

"""Chat samples in one template, from records of many layouts.

Records come as JSON. The nested field paths of a record, hashed, are its fingerprint; the
fingerprint selects a declarative mapping to canonical turns. Turns are then written in one
template with control strings escaped, together with the spans that training takes a loss on.
Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


@dataclass(frozen=True)
class Layout:
    """Where records of one shape keep their turns.

    ``shape`` is what :func:`field_paths` gives for such a record. Either ``turns`` is the path of
    a list whose items hold ``role`` and ``text`` fields, or ``fields`` pairs roles with paths.
    ``names`` gives the template's name for roles that the layout calls otherwise.
    """

    shape: str
    turns: str = ""
    role: str = "role"
    text: str = "content"
    names: tuple[tuple[str, str], ...] = ()
    fields: tuple[tuple[str, str], ...] = ()


LAYOUTS = (
    Layout("OBJECT<messages:ARRAY<OBJECT<content,role>>>", turns="$.messages"),
    Layout("OBJECT<conversations:ARRAY<OBJECT<from,value>>>", turns="$.conversations", role="from", text="value",
           names=(("human", "user"), ("gpt", "assistant"))),
    Layout("OBJECT<completion,prompt>", fields=(("user", "$.prompt"), ("assistant", "$.completion"))),
    Layout("OBJECT<prompt,response>", fields=(("user", "$.prompt"), ("assistant", "$.response"))),
    Layout("OBJECT<prompt,response,system>",
           fields=(("system", "$.system"), ("user", "$.prompt"), ("assistant", "$.response"))),
    Layout("OBJECT<instruction,output>", fields=(("user", "$.instruction"), ("assistant", "$.output"))),
    Layout("OBJECT<input,instruction,output>",
           fields=(("system", "$.instruction"), ("user", "$.input"), ("assistant", "$.output"))),
)


def field_paths(record: Column) -> Column:
    """The nested field names of a variant, without the types of their values."""
    schema = F.schema_of_variant(record)
    return F.regexp_replace(F.regexp_replace(schema, r": (?!OBJECT|ARRAY)[A-Z]+(\([0-9,]+\))?", ""), r"[ `]", "")


def fingerprint(record: Column) -> Column:
    return F.xxhash64(field_paths(record))


def outline(json: Column) -> Column:
    """A record without its texts and repeated items: JSON with the same field paths, but small.

    Variants have a largest size, so the field paths of large records can only be read this way.
    """
    bare = F.regexp_replace(F.regexp_replace(json, r"\\[^u]", "_"), r'("[^"]*+"\s*+:)|(")[^"]*+(")', "$1$2$3")
    return F.array_join(F.array_distinct(F.split(bare, r"(?<=\}),")), ",")


def _names(path: str) -> list[str]:
    return path.removeprefix("$.").split(".")


def _type_of(fields: dict) -> str:
    """The type of a struct from names and their types, which can be such dictionaries again."""
    return f"struct<{','.join(f'`{name}`:{_type_of(kind) if isinstance(kind, dict) else kind}' for name, kind in fields.items())}>"


def turns_of(json: Column, layout: Layout) -> Column:
    """The turns of a JSON record that has this layout, of any size; null if it is malformed."""
    def text(value: Column) -> Column:
        return F.coalesce(value, F.lit(""))

    def at(record: Column, path: str) -> Column:
        for name in _names(path):
            record = record.getField(name)
        return record

    def turn(item: Column) -> Column:
        role = text(item[layout.role])
        for name, known in layout.names:
            role = F.when(item[layout.role] == name, known).otherwise(role)
        return F.struct(role.alias("role"), text(item[layout.text]).alias("text"))

    def turns(record: Column) -> Column:
        if layout.turns:
            return F.transform(at(record, layout.turns), turn)
        return F.array(*[F.struct(F.lit(role).alias("role"), text(at(record, path)).alias("text")) for role, path in layout.fields])

    items = f"array<struct<`{layout.role}`:string,`{layout.text}`:string>>"
    fields: dict = {"_malformed": "string"}
    for path, kind in [(layout.turns, items)] if layout.turns else [(path, "string") for _, path in layout.fields]:
        *above, last = _names(path)
        place = fields
        for name in above:
            place = place.setdefault(name, {})
        place[last] = kind
    # The reader refuses texts of more than 20 million characters unless told otherwise.
    record = F.from_json(json, _type_of(fields), {"columnNameOfCorruptRecord": "_malformed", "maxStringLen": str(2 ** 31 - 1)})
    return F.transform(F.array(record), lambda r: F.when(r["_malformed"].isNull(), turns(r)))[0]


def canonical_turns(records: DataFrame, json: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``turns``, an array of ``role, text``, to records held as JSON in column ``json``.

    Null texts and roles become empty. ``turns`` is null where the text is no JSON or no layout
    has the record's fingerprint, so such records can be counted and a mapping added.
    """
    found = F.lit(None).cast("array<struct<role:string,text:string>>")
    for layout in layouts:
        found = F.when(F.col("_shape") == F.xxhash64(F.lit(layout.shape)), turns_of(F.col(json), layout)).otherwise(found)
    return records.withColumn("_shape", fingerprint(F.try_parse_json(outline(F.col(json))))).withColumn("turns", found).drop("_shape")


def escape(text: Column) -> Column:
    r"""Break every ``<|`` with a backslash; one that is there already gets one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chat(samples: DataFrame) -> DataFrame:
    """Add ``formatted`` and ``loss_spans`` to samples with ``turns``.

    A turn is ``<|im_start|>role``, a line break, the escaped text and ``<|im_end|>``. Roles are
    URL-encoded, so they hold neither line breaks nor control strings. ``loss_spans`` has one span
    per assistant turn: the turn's number and the start and length of its text within the turn,
    in characters. Turns may be none: the sample is then empty.
    """
    turn = F.transform("turns", lambda t: F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n"), escape(t["text"]), F.lit(END)))
    spans = F.filter(F.transform("turns", lambda t, i: F.when(t["role"] == "assistant", F.struct(
        i.alias("turn"), F.lit(len(START) + len("assistant\n") + 1).alias("start"),
        F.char_length(escape(t["text"])).alias("length")))), lambda span: span.isNotNull())
    return samples.withColumn("formatted", F.array_join(turn, "")).withColumn("loss_spans", spans)


def read_chat(samples: DataFrame) -> DataFrame:
    """Recover ``read_turns`` and ``loss_texts`` from ``formatted`` and ``loss_spans`` alone."""
    parts = F.split("formatted", r"<\|im_end\|>\n")
    turns = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda part: F.struct(
        F.url_decode(F.substring_index(F.substr(part, F.lit(len(START) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(part, F.instr(part, "\n") + 1)).alias("text")))
    losses = F.transform("loss_spans", lambda span: unescape(
        F.substr(F.get(F.col("_parts"), span["turn"]), span["start"], span["length"])))
    return samples.withColumn("_parts", parts).withColumn("read_turns", turns).withColumn("loss_texts", losses).drop("_parts")


def format_conversations(records: DataFrame) -> DataFrame:
    """``conv_id, record`` (JSON) to digests of what the formatted samples say when read back."""
    samples = read_chat(format_chat(canonical_turns(records)).select("conv_id", "formatted", "loss_spans"))
    said = F.array_join(F.transform("read_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("loss_texts", "")
    return samples.select(
        "conv_id", F.size("read_turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))

"""Repairing the order of speakers in chats at the lowest cost.

A sound chat is ``(system)? (user assistant)+`` or empty. Each turn can be kept (K, free), given to
the other speaker (R, 1) or deleted (D, 2), and an empty turn can be inserted anywhere (I, 5).
Blank and repeated turns must go; keeping a turn that breaks off costs 5 more. Of the cheapest
repairs, the one whose letters come first in ASCII order is taken.

Costs are worked out from the last turn backwards: for each place, what remains to be paid from each
state of the chat. Only every square-rootth place is stored; walking forward, the places between
two stored ones are worked out again. A chat that was sorted into several partitions is solved
in segments: what a segment does to the costs behind it is four short vectors, so the few
chats cut by a partition's edge are joined up first and then walked in parallel.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.session import map_batches, store

BLANKS = " \t\n\x0b\f\r"
KEY = ["conv_id", "role", "said", "said_too"]
#: Costs of what can't be done.
NEVER = 1 << 40

# States: nothing said yet, system said, user said, assistant said.
START, SYSTEM, USER, ASSISTANT = range(4)
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The speaker that a sound chat can always go on with, and the state after that.
DUE = {START: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}
#: What remains to be paid behind the last turn: the insertions that complete the chat.
AFTER_ALL = (0, 10, 5, 0)
# One character stands for a turn: its role's initial, in upper case if it breaks off, or a digit if it must go.
SOUND, BROKEN, DELETED = "suax", "SUAX", "0123"
INITIALS = {code: SOUND[i] for codes in (SOUND, BROKEN, DELETED) for i, code in enumerate(codes)}


@lru_cache(1 << 14)
def solve(code: str, after: tuple[int, ...]) -> tuple[int, tuple[int, ...], tuple]:
    """One turn, given the costs behind it from each state.

    Returns the costs before it as a common part and what each state has above it, and for each
    state the move to make: (letters, roles written, next state, cost).
    """
    options = []
    for state in range(4):
        some = [("D", "", state, 2)]
        if code not in DELETED:
            broken = 5 * (code in BROKEN)
            if (state, INITIALS[code]) in KEPT:
                some.append(("K", INITIALS[code], KEPT[state, INITIALS[code]], broken))
            some.append(("R", *DUE[state], broken + 1))
        options.append(some)
    before = [min(cost + after[to] for *_, to, cost in some) for some in options]
    for _ in range(3):  # inserted turns lead on to other states, at most three of them
        before = [min(before[state], 5 + before[DUE[state][1]]) for state in range(4)]

    def move(state: int) -> tuple:
        tight = [option for option in options[state] if option[3] + after[option[2]] == before[state]]
        role, to = DUE[state]
        if 5 + before[to] == before[state] and not (tight and tight[0][0] == "D"):
            letters, roles, end, cost = move(to)
            return "I" + letters, role + roles, end, cost + 5
        return tight[0]  # D, K and R stand in ASCII order

    least = min(before)
    moves = tuple(move(state) if before[state] < NEVER else None for state in range(4))
    return least, tuple(min(cost - least, NEVER) for cost in before), moves


def costs_before(codes: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """The costs in front of some turns, given those behind them."""
    paid = 0
    for code in reversed(codes):
        more, after, _ = solve(code, after)
        paid += more
    return tuple(min(paid + cost, NEVER) for cost in after)


def walk(codes: str, state: int, after: tuple[int, ...]) -> Iterator[tuple]:
    """The moves through some turns from ``state``, holding costs for about 2 * sqrt(n) places."""
    size = isqrt(len(codes)) + 1
    starts = range(0, len(codes), size)
    behind = {}
    for low in reversed(starts):
        behind[low] = after
        for code in reversed(codes[low:low + size]):
            after = solve(code, after)[1]
    for low in starts:
        after, moves = behind[low], []
        for code in reversed(codes[low:low + size]):
            _, after, some = solve(code, after)
            moves.append(some)
        for some in reversed(moves):
            yield some[state]
            state = some[state][2]


def _exit(codes: str, state: int, after: tuple[int, ...]) -> int:
    for *_, state, _ in walk(codes, state, after):
        pass
    return state


def distinct_turns(turns: DataFrame) -> DataFrame:
    """Turns without their texts, equal ones of a conversation and turn number as one row.

    ``copies`` counts them, ``code`` says what the repair needs to know, ``blank``, ``duplicate`` and
    ``truncated`` count the rows with each fault, the first that applies.
    """
    visible = F.rtrim("text", F.lit(BLANKS))
    rows = (turns.select(*KEY, "turn", F.left("text", F.lit(40)).alias("opening"), (visible == "").alias("empty"),
                         (~F.right(visible, F.lit(1)).isin(".", "!", "?")).alias("broken"))
            .groupBy(*KEY, "turn", "opening", "empty", "broken").agg(F.count("*").alias("copies")))
    first = (rows.groupBy(*[F.col(c).alias(f"first_{c}") for c in KEY])
             .agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    same = [F.col(c).eqNullSafe(F.col(f"first_{c}")) for c in KEY]
    rows = rows.join(first, same, "left").withColumn("again", F.coalesce(F.struct("turn") > F.col("first"), F.lit(False)))
    place = F.coalesce(F.nullif(F.instr(F.lit(SOUND[:3]), F.left("role", F.lit(1))) * (F.col("role") != "").cast("int"), F.lit(0)), F.lit(4))
    codes = F.when(F.col("empty") | F.col("again"), DELETED).when(F.col("broken"), BROKEN).otherwise(SOUND)
    fault = lambda holds, n: F.when(holds, n).otherwise(0).cast("long")
    single = ~F.col("empty") & ~F.col("again")
    return rows.select(*KEY, "turn", "opening", "copies", F.substr(codes, place, F.lit(1)).alias("code"),
                       fault(F.col("empty"), F.col("copies")).alias("blank"),
                       fault(~F.col("empty"), F.col("copies") - single.cast("int")).alias("duplicate"),
                       fault(single & F.col("broken"), F.lit(1)).alias("truncated"))


def plan_edits(rows: DataFrame) -> DataFrame:
    """Segments of conversations (``conv_id, part``) with their ``turns`` in order and, for each,
    ``letters`` and ``roles`` (initials of what is written), the segment's ``cost`` and its number of
    ``illegal`` neighbours."""
    order = ["conv_id", "turn", "role", "opening", "said", "said_too"]
    placed = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()))
    segments = store(placed.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list(
        F.struct("row", "role", "said", "said_too", "copies", "code"))).alias("turns")), "chat-segments")
    codes = F.array_join("turns.code", "")

    # An edge between partitions cuts at most one conversation, so these are few.
    cut = segments.groupBy(F.col("conv_id").alias("cut_id")).agg(F.count("*").alias("n")).where("n > 1")
    cut = store(segments.join(cut, F.col("conv_id").eqNullSafe(F.col("cut_id"))).select("conv_id", "part", codes.alias("codes")), "cut-chats")
    edges: dict[tuple, tuple] = {}
    if not cut.isEmpty():
        units = [tuple(0 if i == j else NEVER for j in range(4)) for i in range(4)]
        chats = defaultdict(list)
        for conv_id, part, first, last, *costs in _each(cut, lambda codes, _: (codes[0], codes[-1], *map(list, zip(
                *(costs_before(codes, unit) for unit in units), strict=True))), "first string, last string, " + ", ".join(
                f"from_{i} array<long>" for i in range(4))).sort("part").collect():
            chats[conv_id].append((part, first, last, costs))
        behind = {}
        for conv_id, parts in chats.items():
            after = AFTER_ALL
            for part, *_, costs in reversed(parts):
                behind[conv_id, part] = after
                after = tuple(min(a + b for a, b in zip(row, after, strict=True)) for row in costs)
        found = _each(cut, lambda codes, key: ([_exit(codes, s, behind[key]) for s in range(4)],), "exits array<long>").collect()
        exits = {(conv_id, part): ends for conv_id, part, ends in found}
        for conv_id, parts in chats.items():
            state, before = START, ""
            for part, _, last, _ in parts:
                edges[conv_id, part] = state, behind[conv_id, part], before, part == parts[-1][0]
                state, before = exits[conv_id, part][state], last

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for conv_id, part, some in zip(*(batch[c].to_pylist() for c in ("conv_id", "part", "codes")), strict=True):
                state, after, before, last = edges.get((conv_id, part), (START, AFTER_ALL, "", True))
                moves = [list(move) for move in walk(some, state, after)]
                state = moves[-1][2]
                while last and state in (SYSTEM, USER):
                    role, state = DUE[state]
                    moves[-1] = [moves[-1][0] + "I", moves[-1][1] + role, state, moves[-1][3] + 5]
                spoken = [INITIALS[code] for code in before + some]
                illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(spoken, spoken[1:], strict=False))
                found.append(([m[0] for m in moves], [m[1] for m in moves], sum(m[3] for m in moves), illegal))
            columns = zip(*found, strict=True) if found else ([], [], [], [])
            kinds = (pa.list_(pa.string()), pa.list_(pa.string()), pa.int64(), pa.int64())
            yield pa.record_batch([batch[c] for c in ("conv_id", "part", "turns")] + [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                  names=["conv_id", "part", "turns", "letters", "roles", "cost", "illegal"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in segments.schema)
    return store(map_batches(segments.withColumn("codes", codes), edit, f"{fields}, letters array<string>, roles array<string>, cost long, illegal long"), "chat-edits")


def _each(segments: DataFrame, work, schema: str) -> DataFrame:
    """``conv_id, part`` and what ``work(codes, (conv_id, part))`` gives for each segment."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = list(zip(batch["conv_id"].to_pylist(), batch["part"].to_pylist(), strict=True))
            found = [work(codes, key) for codes, key in zip(batch["codes"].to_pylist(), keys, strict=True)]
            if found:
                yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["part"], *map(pa.array, zip(*found, strict=True))],
                                                 ["conv_id", "part", *(part.split()[0] for part in schema.split(", "))])
    kind = segments.schema["conv_id"].dataType.simpleString()
    return map_batches(segments, run, f"conv_id {kind}, part int, {schema}")


def with_hashes(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` with nulls in role and text read as one blank, and text hashes."""
    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    return filled.withColumn("said", F.xxhash64("text")).withColumn("said_too", F.xxhash64(F.lit(1), "text"))


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns of the repaired chats: ``conv_id, place, role, text``; ``place`` orders them."""
    each = (edits.select("conv_id", F.explode(F.arrays_zip("turns", "letters", "roles")).alias("e"))
            .select("conv_id", F.col("e.turns").alias("t"), F.col("e.letters").alias("letters"), F.col("e.roles").alias("roles"))
            .where("roles != ''").select("conv_id", "t.row", "t.role", "t.said", "t.said_too", F.regexp_replace("letters", "D", "").alias("letters"),
                                         "roles", F.posexplode(F.split("roles", "")).alias("n", "initial")))
    letter = F.substr("letters", F.col("n") + 1, F.lit(1))
    named = F.when(F.col("initial") == "u", "user").otherwise("assistant")
    written = each.select("conv_id", F.struct("row", "n").alias("place"), F.when(letter == "K", F.col("role")).otherwise(named).alias("new_role"),
                          (letter == "I").alias("inserted"), "role", "said", "said_too")
    texts = (with_hashes(turns).groupBy(*[F.col(c).alias(f"its_{c}") for c in KEY]).agg(F.any_value("text").alias("text")))
    same = [F.col(c).eqNullSafe(F.col(f"its_{c}")) for c in KEY]
    return (written.join(texts, same).select("conv_id", "place", F.col("new_role").alias("role"),
                                             F.when(F.col("inserted"), "").otherwise(F.col("text")).alias("text")))


def chat_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: SHA-256 of a chat's ``role:text`` lines. Turns stream through the
    hash in order, so a chat of any length needs no memory."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, current, digest = None, None, None
        for batch in batches:
            kind, ids, digests = batch["conv_id"].type, [], []
            for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist(), strict=True):
                if digest is None or conv_id != current:
                    if digest is not None:
                        ids.append(current)
                        digests.append(digest.hexdigest())
                    current, digest = conv_id, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield pa.record_batch([pa.array(ids, kind), pa.array(digests, pa.string())], names=["conv_id", "repaired_sha256"])
        if digest is not None:
            yield pa.record_batch([pa.array([current], kind), pa.array([digest.hexdigest()])], names=["conv_id", "repaired_sha256"])

    lines = (repaired.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
             .repartition("conv_id").sortWithinPartitions("conv_id", "place").drop("place"))
    return map_batches(lines, run, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")


def repair_chats(turns: DataFrame) -> DataFrame:
    """Faults, repair and digest of each conversation in ``conv_id, turn, role, text``.

    Turns go by number, nulls first, then by role and text. Returns ``conv_id``; ``gaps``, missing turn
    numbers; ``blank``, ``duplicate`` and ``truncated`` turns, each counted for its first fault;
    ``illegal`` neighbours; ``cost``; ``audit``, the letters of the repair; and ``repaired_sha256``.
    A null conv_id is a conversation of its own, null roles and texts read as one blank, and an empty
    table gives no rows. Use :func:`repaired_turns` for the repaired chats themselves.
    """
    rows = store(distinct_turns(with_hashes(turns)), "distinct-turns")
    numbers = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")], F.sum(F.col("copies") - 1).alias("copied"))
    edits = plan_edits(rows)
    # Further copies of a turn are deleted right behind it, before anything is inserted.
    letters = F.array_join(F.transform(F.arrays_zip("turns", "letters"), lambda e: F.regexp_replace(
        e["letters"], "([DKR])", F.concat(F.lit("$1"), F.repeat(F.lit("D"), (e["turns"]["copies"] - 1).cast("int"))))), "")
    audits = edits.groupBy("conv_id").agg(F.sum("cost").alias("cost"), F.sum("illegal").alias("illegal"),
                                          F.array_sort(F.collect_list(F.struct("part", letters.alias("letters")))).alias("parts"))
    found = {"number": numbers, "audit": audits, "digest": chat_digests(repaired_turns(turns, edits))}
    joined = numbers
    for name in ("audit", "digest"):
        other = found[name].withColumnRenamed("conv_id", f"{name}_id")
        joined = joined.join(other, F.col("conv_id").eqNullSafe(F.col(f"{name}_id")), "left")
    return joined.select("conv_id", "gaps", "blank", "duplicate", "truncated", (F.col("illegal") + F.col("copied")).alias("illegal"),
                         (F.col("cost") + 2 * F.col("copied")).alias("cost"), F.array_join("parts.letters", "").alias("audit"),
                         F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))

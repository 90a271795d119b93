"""Chat repair against a search over all edits of whole chats, on turns built here."""

import hashlib
import heapq
import random
import re

import pytest

from reviewlens.llm import chat_repair as C

SPACE = " \t\n\x0b\f\r"


def cheapest(rows):
    """Dijkstra over (turn, initials written so far as a state), by cost and then by letters."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, letters, i, state, written = heapq.heappop(heap)
        if i == len(rows) and state in ("", "a"):
            return cost, letters, written
        if (i, state) in done:
            continue
        done.add((i, state))
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[state]
        due = "a" if state == "u" else "u"
        name = {"u": "user", "a": "assistant"}[due]
        heapq.heappush(heap, (cost + 5, letters + "I", i, due, (*written, f"{name}:")))
        if i < len(rows):
            role, text, fault = rows[i]
            heapq.heappush(heap, (cost + 2, letters + "D", i + 1, state, written))
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                heapq.heappush(heap, (cost + more + 1, letters + "R", i + 1, due, (*written, f"{name}:{text}")))
                if role[:1] and role[0] in follows:
                    heapq.heappush(heap, (cost + more, letters + "K", i + 1, role[0], (*written, f"{role}:{text}")))
    return None


def expected(turns):
    chats = {}
    for conv_id, turn, role, text in turns:
        chats.setdefault(conv_id, []).append((turn is not None, turn or 0, role or " " if role is None else role, " " if text is None else text))
    for conv_id, rows in chats.items():
        rows.sort()
        seen, marked, counts = set(), [], dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        for _, _, role, text in rows:
            visible = text.rstrip(SPACE)
            fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None
            seen.add((role, text))
            marked.append((role, text, fault))
            if fault:
                counts[fault] += 1
        numbers = {turn for known, turn, *_ in rows if known}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:], strict=False))
        cost, audit, written = cheapest(marked)
        yield str((conv_id, gaps, *counts.values(), illegal, cost, audit, hashlib.sha256("\n".join(written).encode()).hexdigest()))


def chats(seed, n):
    """Made-up chats with every kind of fault."""
    r = random.Random(seed)
    roles, texts = ["user", "assistant", "system", "tool", "", None, "user", "assistant"], ["Hello.", "No end", "Fine!", " ", "", None, "Why?\n", "So. \t", "ß 漢."]
    rows = []
    for conv_id in [*range(n), None]:
        for turn in range(r.randint(1, 9)):
            row = (conv_id, r.choice([turn, turn, turn, None, turn + 2]), r.choice(roles), r.choice(texts) if r.random() < 0.6 else f"Said {r.random()}.")
            rows += [row] * r.choice([1, 1, 1, 2, 3])
    return rows


@pytest.mark.parametrize("partitions", [1, 40])
def test_repairs_are_cheapest_and_first(spark, partitions):
    # One long chat spans several partitions of the sorted turns.
    rows = chats(1, 150) + [(-5, i, ["user", "assistant", "tool"][i * i % 3], f"Turn {i}" + "." * (i % 7 > 0)) for i in range(400)]
    turns = spark.createDataFrame([(*row, "x", 1) for row in rows], "conv_id long, turn int, role string, text string, part string, copies int")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", partitions == 1)
    try:
        found = sorted(str(tuple(r)) for r in C.repair_chats(turns).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    assert found == sorted(expected(rows))
    assert all(re.fullmatch("[DIKR]*", eval(row)[7]) for row in found)


def test_empty_table(spark):
    assert C.repair_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0

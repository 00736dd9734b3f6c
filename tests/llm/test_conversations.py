"""Conversation repairs against an exhaustive search. All chat turns here are made up for the tests."""

from __future__ import annotations

import heapq
import random
from collections import defaultdict
from hashlib import md5, sha256

from quarry.llm.conversations import conversation_digests, find_repairs, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
DUE = {"": "user", "s": "user", "a": "user", "u": "assistant"}


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        solid = text.rstrip(" \t\n\x0b\x0c\r")
        found.append("blank" if not solid else "duplicate" if (role, text) in seen else "" if solid[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows):
    """Dijkstra over (cost, audit), so the first way to the end is the least of the cheapest."""
    kinds, done, heap = faults(rows), set(), [(0, "", 0, "", ())]
    while True:
        cost, audit, at, last, turns = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            return cost, audit, list(turns)
        if (at, last) in done:
            continue
        done.add((at, last))
        heapq.heappush(heap, (cost + 3, audit + "I", at, DUE[last][0], (*turns, (DUE[last], ""))))
        if at == len(rows):
            continue
        _, role, text = rows[at]
        heapq.heappush(heap, (cost + 4, audit + "D", at + 1, last, turns))
        if kinds[at] in ("", "truncated"):
            stay = cost + 3 * (kinds[at] == "truncated")
            heapq.heappush(heap, (stay + 3, audit + "R", at + 1, DUE[last][0], (*turns, (DUE[last], text))))
            if role[:1] == DUE[last][0] or (role[:1] == "s" and not last):
                heapq.heappush(heap, (stay, audit + "K", at + 1, role[:1], (*turns, (role, text))))


def test_repairs_match_an_exhaustive_search(spark):
    rng = random.Random(3)
    texts = ["Fine.", "Why?", "cut off", "", " \n", None, "Go!\t", "é "]
    rows = [(c, rng.choice([None, *range(8)]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None]), rng.choice(texts), "x")
            for c in [None, *range(150)] for _ in range(rng.randint(1, 9))]
    rows += [(900, t, ("user", "assistant")[t % 2], f"Turn {t}." if t % 7 else "cut", "x") for t in range(3000)]
    rows += [(901, 0, "user", "long " * 100_000 + ".", "x"), *[(902, 5, "user", "Same.", "x")] * 40]
    frame = spark.createDataFrame(rows, SCHEMA)
    repairs = find_repairs(frame)
    found = {r.conv_id: r for r in repairs.collect()}
    repaired, grouped = defaultdict(list), defaultdict(list)
    for r in sorted(repaired_turns(frame, repairs).collect(), key=lambda r: r.place):
        repaired[r.conv_id].append((r.role, r.text))
    digests = dict(conversation_digests(repaired_turns(frame, repairs)).collect())
    for conv, turn, role, text, _ in rows:
        grouped[conv].append((turn, " " if role is None else role, " " if text is None else text))
    assert set(found) == set(grouped)
    for conv, own in grouped.items():
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], md5(f"{len(r[1])}:{r[1]}{r[2]}".encode()).hexdigest()))
        cost, audit, turns = cheapest(own)
        r, kinds, numbers = found[conv], faults(own), {t for t, _, _ in own if t is not None}
        assert (r.cost, r.audit, repaired[conv]) == (cost, audit, turns)
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(kinds.count, ("blank", "duplicate", "truncated")))
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r.illegal == sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        assert digests.get(conv) == (sha256("\n".join(f"{a}:{b}" for a, b in turns).encode()).hexdigest() if turns else None)


def test_a_table_without_rows_has_no_repairs(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert find_repairs(empty).count() == 0
    assert conversation_digests(repaired_turns(empty, find_repairs(empty))).count() == 0

import hashlib
import heapq
import random
from itertools import product

import pytest

from marquee.llm import conversation_repair as repair
from marquee.llm.tables import digests

SCHEMA = "conv_id long, turn int, role string, text string, block int"
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}


def by_cost(rows):
    """The cheapest edits of (initial, fault) pairs, by trying all in the order of cost and letters."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, i, role = heapq.heappop(heap)
        if i == len(rows) and role in ("", "a"):
            return cost, audit
        if (i, role) in done:
            continue
        done.add((i, role))
        for new in FOLLOWERS[role]:
            if new != "s":
                heapq.heappush(heap, (cost + 2, audit + "I", i, new))
            if i < len(rows) and rows[i][1] not in "bd":
                if new == rows[i][0]:
                    heapq.heappush(heap, (cost + (rows[i][1] == "t"), audit + "K", i + 1, new))
                if new != "s":
                    heapq.heappush(heap, (cost + 2 + (rows[i][1] == "t"), audit + "R", i + 1, new))
        if i < len(rows):
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, role))


def test_search_finds_the_cheapest_edits():
    kinds = ["u-", "a-", "s-", "-t", "ud", "at"]
    for n in range(5):
        for rows in product(kinds, repeat=n):
            assert repair.cheapest_edits("".join(rows), "", repair.COMPLETE) == by_cost(rows)
    rng = random.Random(3)
    for _ in range(60):
        rows = [rng.choice("uuaas-") + rng.choice("----tbd") for _ in range(rng.randint(5, 200))]
        cut = rng.randint(0, len(rows))
        cost, letters = repair.repair_plan(["".join(rows[:cut]), "".join(rows[cut:])])
        assert (cost, "".join(letters)) == by_cost(rows)


def test_no_suffix_is_cheaper_than_its_bound():
    rng = random.Random(4)
    for _ in range(300):
        rows = "".join(rng.choice("uuaas-") + rng.choice("----tbd") for _ in range(rng.randint(0, 9)))
        bound = repair.suffix_bounds(rows, repair.COMPLETE)
        for role in FOLLOWERS:
            assert bound(0, role) <= repair.cheapest_edits(rows, role, repair.COMPLETE)[0]


def repaired(spark, rows):
    summary, edits = repair.repaired(spark.createDataFrame(rows, SCHEMA))
    kept = sorted((r for r in edits.collect() if r["edit"] != "D"), key=lambda r: (r["block"], r["step"]))
    found = {r["conv_id"]: r for r in summary.collect()}
    return found, {c: [(r["role"], r["text"]) for r in kept if r["conv_id"] == c] for c in found}


def test_faults_and_repaired_rows(spark):
    rows = [  # made-up turns
        (1, 0, "system", "Be brief.", 0), (1, 1, "user", "Hi?", 0), (1, 1, "user", "Hi?", 0), (1, 4, "assistant", "Well", 0),
        (2, None, None, None, 0), (2, 7, "assistant", "Yes.", 0),
        (3, 0, "user", " \t\n", 0),
        (None, 5, "user", "Who? ", 0), (None, 6, "user", "Me!\n", 0),
    ]
    found, texts = repaired(spark, rows)
    columns = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    assert [found[1][c] for c in columns] == [2, 0, 1, 1, 1, 4, "KKDK"]
    assert texts[1] == [("system", "Be brief."), ("user", "Hi?"), ("assistant", "Well")]
    assert [found[2][c] for c in columns] == [0, 1, 0, 0, 1, 5, "DIK"] and texts[2] == [("user", ""), ("assistant", "Yes.")]
    assert [found[3][c] for c in columns] == [0, 1, 0, 0, 0, 3, "D"] and texts[3] == []
    assert [found[None][c] for c in columns] == [0, 0, 0, 0, 1, 2, "KR"]
    assert texts[None] == [("user", "Who? "), ("assistant", "Me!\n")]


def test_long_conversation_over_many_blocks(spark):
    rng = random.Random(6)
    rows = [(1, t - 300, rng.choice(["user", "assistant"]), f"Turn {t}" + rng.choice([".", ""]), 0) for t in range(900) if t % 7]
    rows += [(1, 2000, "assistant", "Turn 1.", 0), (1, 2000, "assistant", "Turn 1.", 0), (1, None, "user", "x" * 100_000, 0)]
    found, texts = repaired(spark, rows)
    ordered = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2], r[3]))
    seen, codes = set(), []
    for _, _, role, text, _ in ordered:
        codes.append(role[0] + ("d" if (role, text) in seen else "-" if text[-1] in ".!?" else "t"))
        seen.add((role, text))
    assert (found[1]["cost"], found[1]["audit"]) == by_cost(codes)
    assert "".join(role[0] for role, _ in texts[1]) == "ua" * (len(texts[1]) // 2)
    left = [r[3] for r, edit in zip(ordered, found[1]["audit"].replace("I", "")) if edit != "D"]
    assert [text for _, text in texts[1] if text] == left


def test_empty_table(spark):
    assert repaired(spark, []) == ({}, {})


@pytest.mark.parametrize("keys", [[], [None, 1, 1, 2, 2, 2]])
def test_digests_follow_the_order(spark, keys):
    lines = [(k, i, f"é{i}") for i, k in enumerate(keys)]
    rows = spark.createDataFrame(lines[::-1], "k long, i int, line string")
    want = {k: hashlib.sha256("\n".join(x for q, _, x in lines if q == k).encode()).hexdigest() for k in keys}
    assert {r["k"]: r["sha256"] for r in digests(rows, "k", ["i"], "line").collect()} == want

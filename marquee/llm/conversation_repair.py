"""Repair the structure of chats: an optional system turn, then user and assistant in turn.

Rows can be kept, given another role or deleted, and empty turns inserted. The
cheapest edits are found by a depth-first branch and bound on an explicit stack.
It drops a prefix of edits if its cost and the least cost of the rows to come
reach the best solution so far, or if a better prefix led to the same place.

A conversation is cut into blocks by ranges of turns, which are sorted and
written by many tasks. The search itself sees two letters a row and joins the
best edits of successive blocks, so that long conversations don't make it slower
than their length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import written
from marquee.operators.kernels import join_groups

TURNS_PER_BLOCK = 256
SPACES = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
UNFINISHED_COST = 1
#: What any edit adds to the cost of a row's fault.
LEAST_EDIT = 2
#: The roles that may follow one of the given initial; the empty one is the start.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
#: Letters of a row's first fault. Rows with one of the first two must go.
FAULTS = {"blank": "b", "duplicate": "d", "truncated": "t"}
MUST_GO = "bd"

PLAN = ("conv_id {}, cost long, illegal long, audit string, "
        "blocks array<struct<block: long, steps: array<struct<edit: string, place: int, role: string>>>>")


@lru_cache(1 << 16)
def cheapest_edits(rows: str, start: str, ends: tuple[str, ...], last: bool = True) -> tuple[int, str] | None:
    """The cost and the letters of the cheapest edits of ``rows`` that lead from the role ``start`` to one of ``ends``.

    ``rows`` has two letters for each: the role's initial and the fault. Of
    equally cheap edits, the first by their letters win. Turns can be inserted
    before every row and, if these rows are the ``last``, after them. None if
    no edits lead there.
    """
    n = len(rows) // 2
    least = suffix_bounds(rows, ends)
    best: tuple[int, str] | None = None
    reached: dict[tuple[int, str], tuple[int, str]] = {}
    stack = [(least(0, start), 0, start, 0, "")]
    while stack:
        bound, i, state, cost, audit = stack.pop()
        if best and (bound, audit) >= best or (i, state) in reached and reached[i, state] <= (cost, audit):
            continue
        reached[i, state] = (cost, audit)
        if i == n and state in ends:
            best = (cost, audit)
        following = FOLLOWERS[state]
        branches = []
        if i < n:
            role, fault = rows[2 * i], rows[2 * i + 1]
            branches.append((COSTS[DELETE], DELETE, i + 1, state))
            if fault not in MUST_GO:
                extra = UNFINISHED_COST if fault == "t" else 0
                branches += [(COSTS[REROLE] + extra, REROLE, i + 1, r) for r in following if r in ROLES]
                if role in following:
                    branches.append((COSTS[KEEP] + extra, KEEP, i + 1, role))
        if i < n or last:
            branches += [(COSTS[INSERT], INSERT, i, r) for r in following if r in ROLES]
        nodes = [(cost + more + least(j, to), audit + edit, j, to, cost + more) for more, edit, j, to in branches]
        stack += [(total, j, to, spent, letters) for total, letters, j, to, spent in sorted(nodes, reverse=True)]
    return best


def suffix_bounds(rows: str, ends: tuple[str, ...]) -> Callable[[int, str], int]:
    """A function of a row's number and the role before it, that gives a cost which no edits of the rows from there on undercut.

    Faults have their own cost. Beyond it, each illegal succession takes an
    edit between the two rows or of one of them, and no edit serves two
    successions that share no row.
    """
    n = len(rows) // 2
    faults, edits, following = [0] * (n + 1), [0] * (n + 2), [n] * (n + 1)

    def at(i: int, before: str) -> int:
        row = following[i]
        role_fits = before in ends if row == n else rows[2 * row] in FOLLOWERS.get(before, "")
        return edits[row] if role_fits else max(edits[row], 1 + edits[following[row + 1] if row < n else n + 1])

    for i in reversed(range(n)):
        fault = rows[2 * i + 1]
        if fault in MUST_GO:
            faults[i], following[i], edits[i] = faults[i + 1] + COSTS[DELETE], following[i + 1], edits[i + 1]
        else:
            faults[i], following[i] = faults[i + 1] + (UNFINISHED_COST if fault == "t" else 0), i
            edits[i] = at(i + 1, rows[2 * i])
    return lambda i, before: faults[i] + LEAST_EDIT * at(i, before)


def repair_plan(blocks: list[str]) -> tuple[int, list[str]]:
    """The cost and the letters, by block, of the cheapest edits of a conversation."""
    paths: dict[str, tuple[int, list[str]]] = {"": (0, [])}
    for i, rows in enumerate(blocks):
        last = i == len(blocks) - 1
        longer: dict[str, tuple[int, list[str]]] = {}
        for start, (cost, letters) in paths.items():
            for ends in [COMPLETE] if last else [(e,) for e in FOLLOWERS]:
                if found := cheapest_edits(rows, start, ends, last):
                    path = (cost + found[0], [*letters, found[1]])
                    longer[ends[0]] = min(longer.get(ends[0], path), path, key=lambda p: (p[0], "".join(p[1])))
        paths = longer
    return paths[""]


def _steps(letters: str, roles: str, state: str) -> tuple[list[dict], str]:
    """What each edit of a block does to which row, and the role after it."""
    steps, place = [], 0
    for edit in letters:
        role = None
        if edit in (REROLE, INSERT):
            state = next(r for r in FOLLOWERS[state] if r in ROLES)
            role = ROLES[state]
        elif edit == KEEP:
            state = roles[place]
        steps.append({"edit": edit, "place": None if edit == INSERT else place, "role": role})
        place += edit != INSERT
    return steps, state


def _planned(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        plans = []
        for conversation in batch.to_pylist():
            codes = [b["codes"] for b in conversation["blocks"]]
            cost, letters = repair_plan(codes)
            roles, state, blocks = "".join(codes)[::2], "", []
            for block, rows, edits in zip(conversation["blocks"], codes, letters):
                steps, state = _steps(edits, rows[::2], state)
                blocks.append({"block": block["block"], "steps": steps})
            illegal = sum(b not in FOLLOWERS.get(a, "") for a, b in zip(roles, roles[1:]))
            plans.append({"conv_id": conversation["conv_id"], "cost": cost, "illegal": illegal, "audit": "".join(letters), "blocks": blocks})
        yield pa.RecordBatch.from_pylist(plans, schema)


def diagnosed(rows: DataFrame) -> DataFrame:
    """Rows ``(conv_id, turn, role, text)`` with their ``block``, their ``place`` in it, and their first ``fault``.

    Blank texts, repetitions of an earlier role and text, and texts that don't
    end a sentence are faults. Rows go by turn, null first; those of one turn by
    role and text. A missing role or text counts as one space.
    """
    end = F.rtrim("text", F.lit(SPACES))
    first = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (
        F.when(end == "", "blank").when(F.row_number().over(first) > 1, "duplicate")
        .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated"))
    space = F.lit(" ")
    told = rows.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    block = F.coalesce(F.floor(F.col("turn") / TURNS_PER_BLOCK), F.lit(-(1 << 63)))
    order = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text", F.col("fault") == "duplicate")
    return told.withColumn("fault", fault).withColumn("block", block).withColumn("place", F.row_number().over(order) - 1)


def repaired(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The faults and the cheapest repair of every conversation, and the edits.

    The first table has ``conv_id, gaps`` (turns missing between the first and
    the last), counts of ``blank, duplicate, truncated`` rows and of ``illegal``
    successions of roles, ``cost`` and ``audit``, the edits' letters. The second
    has one row per edit in the order of ``block`` and ``step``, with the
    ``role`` and ``text`` that it leaves; those of deleted rows are not part of
    the repaired conversation. An empty table gives two empty ones.
    """
    rows = written(diagnosed(rows), "conversation_rows")
    initial = F.substring("role", 1, 1)
    letter = F.lit("-")
    for fault, code in FAULTS.items():
        letter = F.when(F.col("fault") == fault, code).otherwise(letter)
    code = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"), letter)
    blocks = rows.groupBy("conv_id", "block").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("place", code.alias("code"))))["code"], "").alias("codes"),
        F.min("turn").alias("first"), F.max("turn").alias("last"), F.size(F.collect_set("turn")).alias("turns"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULTS))
    conversations = written(blocks.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("block", "codes"))).alias("blocks"),
        F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("turns"), F.lit(0)).cast("long").alias("gaps"),
        *(F.sum(fault).alias(fault) for fault in FAULTS)), "conversations")

    id_type = rows.schema["conv_id"].dataType
    schema = rows.sparkSession.createDataFrame([], PLAN.format(id_type.simpleString()))
    arrow = schema.toArrow().schema
    plans = written(conversations.select("conv_id", "blocks").mapInArrow(lambda batches: _planned(batches, arrow), schema.schema), "repair_plans")

    summary = join_groups(conversations.drop("blocks"), plans.select("conv_id", "illegal", "cost", "audit"), ["conv_id"])
    steps = plans.select("conv_id", F.inline("blocks")).select("conv_id", "block", F.posexplode("steps").alias("step", "edit"))
    steps = steps.select("conv_id", "block", "step", "edit.*").withColumnRenamed("role", "new_role")
    found = join_groups(steps, rows.select("conv_id", "block", "place", "role", "text"), ["conv_id", "block", "place"], "left")
    edits = found.select("conv_id", "block", "step", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return summary, edits

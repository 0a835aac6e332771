"""Repair of chat conversations: the cheapest edits after which user and assistant take turns.

Each row is kept, given another role or deleted, and empty turns may be
inserted, so that the roles read: perhaps a system turn, then user and assistant
in alternation, ending with the assistant.

1. A global sort numbers all rows. Rows shrink to what the edits depend on: the
   role's initial and the row's fault. Stretches of SEGMENT rows at most are
   solved apart, so a very long conversation is spread over many tasks.
2. A stretch is a graph: a node is a row and the role before it, an arc is an
   edit. Cost DP finds the cheapest way from each role before the stretch to
   each role after it. The edits' initials spell an audit. Arcs of one node bear
   different initials, so its least arc is known at once; to compare audits that
   end differently, all nodes are ranked by the first 1, 2, 4, ... edits of their
   least audits, and each doubling also doubles how far the nodes' pointers reach.
3. The stretches of a conversation are chained by cost and, where costs tie, by
   rank. Doubled pointers have spelt out the audits of all ways; the chosen ones
   are joined and applied to the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.tables import saved

#: Rows of a stretch that is solved in one piece, and rows (with padding) solved at once.
SEGMENT, BLOCK = 4096, 8192
WHITE = " \t\n\x0b\x0c\r"
#: What a row may cost: inserting a turn, deleting one, a new role, leaving a truncated text in.
INSERT, DELETE, REROLE, TRUNCATED = 5, 2, 1, 5
#: Edits in the order of their initials.
EDITS = b"\0DIKR"
#: The role so far: none, system, user, assistant; and the role after one more user or assistant turn.
NONE, SYSTEM, USER, ASSISTANT = range(4)
AFTER_TURN = np.array([USER, USER, ASSISTANT, USER])
#: The role after keeping a row whose role starts with s, u, a or anything else; -1 if it does not fit.
AFTER_KEPT = np.array([[SYSTEM, -1, -1, -1], [USER, USER, -1, USER], [-1, -1, ASSISTANT, -1], [-1] * 4])
NEVER = 1 << 28
#: Of a row: its initial's number, and whether it must go or is truncated.
GONE, CUT = 4, 8


@dataclass
class Repair:
    """The outcome for every conversation, and its turns after the repair."""

    summary: DataFrame
    turns: DataFrame


def repaired(turns: DataFrame) -> Repair:
    """Repair conversations (conv_id, turn, role, text), whose rows are ordered by turn, then role and text.

    A row's first fault counts: blank (no text but white space), duplicate (role
    and text occurred earlier in the conversation), truncated (the last
    character is none of .!?). Blank and duplicate rows are deleted. Of the
    cheapest repairs, the one whose audit comes first in ASCII order is taken.

    summary has, per conversation: gaps (turn numbers missing between the lowest
    and the highest), blank, duplicate, truncated, illegal (neighbouring roles
    that may not follow each other), cost and audit. turns has conv_id, place,
    part, role and text, in order of place and part.

    Null roles and texts count as one space, null turns come first and leave no
    gap, and rows without a conv_id belong to no conversation. Other columns are
    ignored; no rows give no conversations.
    """
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    order = ["conv_id", "turn", "role"]
    rows = rows.repartitionByRange(*order, F.left("text", F.lit(64))).sortWithinPartitions(*order, "text")
    rows = saved(rows.withColumn("place", F.monotonically_increasing_id()), "turns")

    trimmed = F.rtrim("text", F.lit(WHITE))
    initial = F.position(F.left("role", F.lit(1)), F.lit("sua")) - 1
    initial = F.when((F.length("role") > 0) & (initial >= 0), initial).otherwise(3)
    about = rows.select(
        "conv_id", "place", "role", F.xxhash64("text").alias("key"), F.xxhash64(F.lit(1), "text").alias("key2"),
        initial.alias("initial"), (trimmed == "").alias("blank"), (~F.right(trimmed, F.lit(1)).isin(*".!?")).alias("cut"),
    )
    first = about.groupBy("conv_id", "role", "key", "key2").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    about = about.join(first, "place", "left").withColumn("repeat", F.col("first").isNull() & ~F.col("blank"))
    kind = F.col("initial") + F.when(F.col("blank") | F.col("repeat"), GONE).when(F.col("cut"), CUT).otherwise(0)
    segments = about.groupBy("conv_id", F.expr(f"place div {SEGMENT}").alias("segment")).agg(
        F.count_if("blank").alias("blank"), F.count_if("repeat").alias("duplicate"),
        F.array_sort(F.collect_list(F.struct("place", kind.cast("int").alias("kind")))).alias("rows"),
    )
    segments = segments.select("conv_id", "segment", "blank", "duplicate", F.col("rows.place").alias("places"), F.col("rows.kind").alias("kinds"))
    ways = "first int, last int, illegal long, truncated long, costs array<long>, ranks array<long>, audits array<string>"
    solved = saved(segments.mapInArrow(_solved, f"conv_id long, segment long, blank long, duplicate long, places array<long>, kinds array<int>, {ways}"), "segments")
    ends = solved.select("conv_id", "segment", "first", "last", "costs", "ranks").repartition("conv_id").sortWithinPartitions("conv_id", "segment")
    ways = ends.mapInArrow(_chained, "conv_id long, segment long, way int, closed boolean, joint long, cost long")
    chosen = solved.join(ways, ["conv_id", "segment"])
    audit = F.concat(F.get("audits", F.col("way")), F.when(F.col("closed"), "I").otherwise(""))
    chosen = saved(chosen.withColumn("audit", audit).drop("audits", "costs", "ranks"), "repairs")

    turn = F.col("turn")
    gaps = rows.groupBy("conv_id").agg(F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0)).cast("long").alias("gaps"))
    summary = chosen.groupBy("conv_id").agg(
        *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")), F.sum(F.col("illegal") + F.col("joint")).alias("illegal"), F.sum("cost").alias("cost"),
        F.array_join(F.array_sort(F.collect_list(F.struct("segment", "audit")))["audit"], "").alias("audit"),
    )
    edits = chosen.select("conv_id", "places", "kinds", "way", "audit").mapInArrow(_edits, "conv_id long, place long, part int, new string")
    texts = rows.select("place", "role", "text", F.lit(1).alias("part"))
    after = edits.join(texts, ["place", "part"], "left")
    after = after.select("conv_id", "place", "part", F.coalesce("new", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return Repair(gaps.join(summary, "conv_id"), after)


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cheapest ways through each segment, from every role before it (rows of a matrix) to every role after it."""
    for batch in batches:
        kinds = [np.asarray(k.values) for k in batch["kinds"]]
        order = sorted(range(len(kinds)), key=lambda i: len(kinds[i]))
        found: list = [None] * len(kinds)
        while order:
            longest = len(kinds[order[-1]])
            block = order[-max(1, BLOCK // longest) :]
            del order[-len(block) :]
            for i, ways in zip(block, zip(*_ways([kinds[i] for i in block]))):
                found[i] = ways
        initials = [k % 4 for k in kinds]
        columns = [
            [int(k[0]) for k in initials], [int(k[-1]) for k in initials],
            [int((~_follows(k[:-1], k[1:])).sum()) for k in initials], [int((k >= CUT).sum()) for k in kinds],
            *([row[c] for row in found] for c in range(3)),
        ]
        types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.string())]
        names = ["first", "last", "illegal", "truncated", "costs", "ranks", "audits"]
        kept = ["conv_id", "segment", "blank", "duplicate", "places", "kinds"]
        yield pa.record_batch([*(batch[c] for c in kept), *map(pa.array, columns, types)], [*kept, *names])


def _follows(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Whether initials may follow each other: su, ua or au."""
    return ((after == 1) & ((before == 0) | (before == 2))) | ((after == 2) & (before == 1))


def _ways(kinds: list[np.ndarray]) -> tuple[list, list, list]:
    """Costs, ranks and audits of the cheapest ways through several segments: 16 for each, as 4 x 4."""
    n, length = len(kinds), max(map(len, kinds))
    ends = np.array([len(k) for k in kinds])
    padded = np.zeros((n, length), np.int64)
    for row, k in zip(padded, kinds):
        row[: len(k)] = k
    # Nodes are (segment, role at the end, row, role so far, inserted before this row).
    shape = (n, 4, length + 1, 4, 2)
    cost = np.full(shape, NEVER)
    label = np.zeros(shape, np.int8)
    to = np.arange(cost.size).reshape(shape)
    node = to.copy()
    for role in range(4):
        cost[:, role, :, role, 0] = 0  # where a segment has ended; overwritten before that
    for i in range(length - 1, -1, -1):
        live = np.flatnonzero(ends > i)
        kind = padded[live, i]
        gone, cut = ((kind & GONE) > 0)[:, None, None], ((kind & CUT) > 0)[:, None, None] * TRUNCATED
        rest, ahead = cost[live, :, i + 1, :, 0], node[live, :, i + 1, :, 0]
        kept = AFTER_KEPT[kind % 4][:, None, :].repeat(4, axis=1)
        keep = np.where(gone | (kept < 0), NEVER, np.take_along_axis(rest, kept.clip(0), 2) + cut)
        rerole = np.where(gone, NEVER, rest[:, :, AFTER_TURN] + REROLE + cut)
        never = np.full_like(rest, NEVER)
        arcs = np.stack([rest + DELETE, never, keep, rerole])
        targets = np.stack([ahead, ahead, np.take_along_axis(ahead, kept.clip(0), 2), ahead[:, :, AFTER_TURN]])
        for inserted in (1, 0):
            if not inserted:
                arcs[1] = cost[live, :, i, :, 1][:, :, AFTER_TURN] + INSERT
                targets[1] = node[live, :, i, :, 1][:, :, AFTER_TURN]
            least = arcs.argmin(axis=0)  # the first of equal ones, so the least initial
            cost[live, :, i, :, inserted] = np.minimum(np.take_along_axis(arcs, least[None], 0)[0], NEVER)
            label[live, :, i, :, inserted] = least + 1
            to[live, :, i, :, inserted] = np.take_along_axis(targets, least[None], 0)[0]
    rank, reach = label.ravel().astype(np.int64), to.ravel()
    path = node[:, :, 0, :, 0].transpose(0, 2, 1).reshape(-1, 1)  # by role before, then role after
    while path.shape[1] <= 2 * length:
        path = np.concatenate([path, reach[path]], axis=1)
        rank = np.unique(rank * (len(rank) + 1) + rank[reach], return_inverse=True)[1]
        reach = reach[reach]
    audits = np.ascontiguousarray(np.frombuffer(EDITS, np.uint8)[label.ravel()[path]]).view(f"S{path.shape[1]}").reshape(n, 16)
    start = path[:, 0]
    return cost.ravel()[start].reshape(n, 16).tolist(), rank[start].reshape(n, 16).tolist(), audits.astype(str).tolist()


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The way to take through each segment; a conversation's segments come in order."""
    def rows():
        for batch in batches:
            yield from batch.to_pylist()

    names = ["conv_id", "segment", "way", "closed", "joint", "cost"]
    out: list = []
    schema = None
    for conv, group in groupby(rows(), key=lambda row: row["conv_id"]):
        parts = list(group)
        rest = [0, NEVER, INSERT, 0]  # to end with: nothing, a system turn, a user turn without answer, an answer
        choices = []
        for part in reversed(parts):
            ways = [min((part["costs"][4 * a + b] + rest[b], part["ranks"][4 * a + b], b) for b in range(4)) for a in range(4)]
            choices.append([b for _, _, b in ways])
            rest = [total for total, _, _ in ways]
        role, before = NONE, None
        for k, (part, choice) in enumerate(zip(parts, reversed(choices))):
            way = 4 * role + choice[role]
            role = choice[role]
            closed = k == len(parts) - 1 and role == USER
            joint = int(before is not None and not _follows(np.array([before]), np.array([part["first"]]))[0])
            out.append((conv, part["segment"], way, closed, joint, part["costs"][way] + INSERT * closed))
            before = part["last"]
        if len(out) >= 10_000:
            yield _batch(out, names)
            out = []
    if out:
        yield _batch(out, names)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = {"way": pa.int32(), "part": pa.int32(), "new": pa.string()}
    return pa.record_batch([pa.array(column, kinds.get(name)) for name, column in zip(names, zip(*rows))], names)


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every turn after the repair: the place of the row it comes from (part 1), or next to which it is inserted (parts 0 and 2)."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            role, at, places = row["way"] // 4, 0, row["places"]
            for edit in row["audit"]:
                if edit == "I":
                    role = int(AFTER_TURN[role])
                    place, part = (places[at], 0) if at < len(places) else (places[-1], 2)
                    out.append((row["conv_id"], place, part, "user" if role == USER else "assistant"))
                    continue
                if edit == "R":
                    role = int(AFTER_TURN[role])
                    out.append((row["conv_id"], places[at], 1, "user" if role == USER else "assistant"))
                elif edit == "K":
                    # Only a first turn can be kept as a system turn; all others alternate.
                    system = role == NONE and row["kinds"][at] % 4 == 0
                    role = SYSTEM if system else int(AFTER_TURN[role])
                    out.append((row["conv_id"], places[at], 1, None))
                at += 1
        if out:
            yield _batch(out, ["conv_id", "place", "part", "new"])

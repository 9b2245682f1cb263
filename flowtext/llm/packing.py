"""Pack tokenised documents into as few training sequences as possible.

Documents longer than a sequence are cut into full pieces and a rest. The pieces are
then packed by their lengths alone: there are at most ``capacity`` different ones, so
the histogram is small however large the corpus is, and the plan is made from it.

1. Linear grouping: long pieces, sorted by length, fall into groups of equal size, and
   each piece counts as long as the longest of its group.
2. With so few sizes, the fullest combinations are found exactly and used as often as
   the groups allow.
3. The actual pieces take the places of their groups.
4. Short pieces fill what is left, longest first, each into the fullest sequence that
   still holds it.

Two plans are made: pieces are long from an eighth of a sequence on, or only from half of one.
The plan with fewer sequences is used.

Spark numbers the pieces of each length and looks up their places. NULL and empty texts
consist of the end token only. Rows that repeat a document are packed each for itself.
An empty table gives an empty result.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowtext.llm.word_tokens import WordEncoder
from flowtext.llm.windows import slices
from flowtext.workspace import materialize

CAPACITY = 4096
END_TOKEN = 1
GROUPS = 48
#: Pieces from this part of a sequence on are long: at most eight fit into one.
LONG_SHARE = 1 / 8
#: Pieces of one length are numbered in slices of about this many.
SLICE_ROWS = 200_000

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
PLAN_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, width bigint, sequence bigint, place bigint"


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_token: int = END_TOKEN) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``capacity``.

    ``start`` counts the document's ids before the piece; ``ids`` holds little-endian
    unsigned 32-bit numbers. An end token closes each document.
    """
    definition = WordEncoder.read_definition(tokenizer_path)
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_token], "<u4").tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.shared(shared.value)
        step = 4 * capacity
        for batch in slices(batches):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"))):
                ids += end
                rows += [
                    (doc_id, i, at // 4, min(step, len(ids) - at) // 4, ids[at : at + step])
                    for i, at in enumerate(range(0, len(ids), step))
                ]
            columns = list(zip(*rows))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids"]
            )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(cut, PIECE_SCHEMA)


class _Plan:
    """Places for pieces of each length, as runs of neighbouring sequences filled alike."""

    def __init__(self, histogram: dict[int, int], capacity: int):
        self.capacity, self.left, self.used = capacity, dict(histogram), defaultdict(int)
        self.sequences = 0
        self.rows: list[tuple[int, int, int, int, int, int]] = []
        self.room: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs (first sequence, sequences)
        self.rooms: list[int] = []

    def place(self, length: int, count: int, width: int, sequence: int, place: int) -> None:
        """Give ``count`` pieces places in ``width`` sequences, layer upon layer from ``place`` on."""
        first = self.used[length]
        self.used[length] += count
        self.rows.append((length, first, first + count, width, sequence, place))

    def leave(self, free: int, sequence: int, width: int) -> None:
        if width and free:
            if free not in self.room:
                bisect.insort(self.rooms, free)
            self.room.setdefault(free, []).append((sequence, width))

    def take(self, length: int) -> tuple[int, int, int] | None:
        """The fullest run of sequences that still holds a piece of this length."""
        at = bisect.bisect_left(self.rooms, length)
        if at == len(self.rooms):
            return None
        free = self.rooms[at]
        sequence, width = self.room[free].pop()
        if not self.room[free]:
            del self.room[free]
            self.rooms.pop(at)
        return free, sequence, width

    def long_pieces(self, smallest: int, groups: int) -> None:
        lengths = sorted((n for n in self.left if n >= smallest), reverse=True)
        share = max(-(-sum(self.left[n] for n in lengths) // groups), 1)
        members: list[list[list[int]]] = []  # by group: [length, pieces]
        held = share
        for n in lengths:
            count = self.left.pop(n)
            while count:
                if held == share:
                    members.append([])
                    held = 0
                now = min(count, share - held)
                members[-1].append([n, now])
                held, count = held + now, count - now
        sizes = [m[0][0] for m in members]
        counts = [sum(c for _, c in m) for m in members]
        while any(counts):
            chosen = fullest(sizes, counts, self.capacity)
            times = min(counts[g] // chosen.count(g) for g in set(chosen))
            for g in chosen:
                counts[g] -= times
            queues = [_take(members[g], times) for g in chosen]
            while queues[0]:
                width, place = min(q[0][1] for q in queues), 0
                for q in queues:
                    self.place(q[0][0], width, width, self.sequences, place)
                    place += q[0][0]
                    q[0][1] -= width
                    if not q[0][1]:
                        q.pop(0)
                self.leave(self.capacity - place, self.sequences, width)
                self.sequences += width

    def short_pieces(self) -> None:
        for length in sorted(self.left, reverse=True):
            count = self.left.pop(length)
            while count:
                run = self.take(length)
                if run is None:
                    run = self.capacity, self.sequences, -(-count // (self.capacity // length))
                    self.sequences += run[2]
                free, sequence, width = run
                layers = free // length
                full = min(width, count // layers)
                if full:
                    self.place(length, full * layers, full, sequence, self.capacity - free)
                    self.leave(free - layers * length, sequence, full)
                    count -= full * layers
                if full < width:
                    rest = min(count, layers)
                    if rest:
                        self.place(length, rest, 1, sequence + full, self.capacity - free)
                        self.leave(free - rest * length, sequence + full, 1)
                        count -= rest
                    self.leave(free, sequence + full + bool(rest), width - full - bool(rest))


def _take(members: list[list[int]], count: int) -> list[list[int]]:
    """Remove ``count`` pieces from the front of a group."""
    taken = []
    while count:
        now = min(count, members[0][1])
        taken.append([members[0][0], now])
        members[0][1] -= now
        count -= now
        if not members[0][1]:
            members.pop(0)
    return taken


def fullest(sizes: list[int], counts: list[int], capacity: int) -> list[int]:
    """Groups whose sizes fill a sequence best, the largest remaining group among them."""
    first = next(g for g, c in enumerate(counts) if c)
    free = capacity - sizes[first]
    via = np.full(free + 1, -1)  # the group that last reached each sum
    reached = np.zeros(free + 1, bool)
    reached[0] = True
    for g, size in enumerate(sizes):
        for _ in range(min(counts[g] - (g == first), free // size)):
            new = np.zeros_like(reached)
            new[size:] = reached[: free + 1 - size]
            new &= ~reached
            if not new.any():
                break
            via[new] = g
            reached |= new
    chosen, total = [first], int(np.flatnonzero(reached)[-1])
    while total:
        chosen.append(int(via[total]))
        total -= sizes[chosen[-1]]
    return chosen


def packing_plan(histogram: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS) -> list[tuple[int, ...]]:
    """Where the pieces of each length go.

    A row ``(length, first_rank, end_rank, width, sequence, place)`` covers the pieces of
    that length numbered from ``first_rank`` to before ``end_rank``: the i-th of them goes to
    sequence ``sequence + i % width``, at ``place + length * (i // width)``.
    """
    plans = []
    for smallest in (max(int(capacity * LONG_SHARE), 1), capacity // 2 + 1):
        plan = _Plan(histogram, capacity)
        plan.long_pieces(smallest, groups)
        plan.short_pieces()
        plans.append(plan)
    return min(plans, key=lambda p: p.sequences).rows


def _ranked(pieces: DataFrame, rows: int) -> DataFrame:
    """``row, length, rank``: number the pieces of each length from 0, in slices, so that a common length is no single task's work."""
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(rows // SLICE_ROWS + 1))
    sliced = pieces.select(F.struct(*pieces.columns).alias("row"), "length", part.alias("slice"))
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sliced.groupBy("length", "slice").agg(F.count(F.lit(1)).alias("in_slice"))
    offsets = sizes.select("length", "slice", F.coalesce(F.sum("in_slice").over(before), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("length", "slice").orderBy("row.doc_id", "row.piece"))
    ranked = sliced.withColumn("number", number).join(offsets, ["length", "slice"])
    return ranked.select("row", "length", (F.col("before") + F.col("number") - 1).alias("rank"))


def best_fit_pack(pieces: DataFrame, capacity: int = CAPACITY, groups: int = GROUPS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id, piece, length``; other columns stay."""
    pieces = materialize(pieces.drop("sequence_id", "offset"), "token-pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = pieces.sparkSession.createDataFrame(packing_plan(histogram, capacity, groups), PLAN_SCHEMA)
    ranked = _ranked(pieces, sum(histogram.values()))
    inside = (F.col("p.length") == F.col("r.length")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    i = F.col("rank") - F.col("first_rank")
    layer = F.floor(i / F.col("width"))
    return ranked.alias("p").join(F.broadcast(plan).alias("r"), inside).select(
        "p.row.*",
        (F.col("sequence") + i % F.col("width")).alias("sequence_id"),
        (F.col("place") + F.col("p.length") * layer).alias("offset"),
    )

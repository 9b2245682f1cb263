"""Remove long strings that occur more than once anywhere in a corpus.

Every byte goes that is covered by a string of ``length`` bytes which also starts somewhere
else, in the same text or another one. Strings are judged on the input and may overlap.

Whole repeated stretches are found by their hashes (see ``passages``). Where stretches are
only partly equal, a suffix array of them decides. It is built in two stages: only
suffixes that are smaller than their successor are sorted directly, the others follow by
scanning the buckets of first bytes in order; then common prefixes of neighbours are
measured. Stretches with one key are compared in one task; a key with too many of them is
split by longer keys first, so no task's share grows with the corpus.

Texts are UTF-8 bytes; NULL counts as empty. What is kept may be cut within a character
and is therefore binary. Rows with one ``doc_id`` must have one text; each of them gets
the same result. A row without an id is not compared and stays whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtext.llm.passages import repeated_runs, with_ranges
from flowtext.llm.windows import byte_values, slices, text_buffer
from flowtext.workspace import materialize

LENGTH = 400
#: Bytes of stretches in one suffix array.
ARRAY_BYTES = 2 << 20
#: Stretches with one key and more bytes than this are split by longer keys.
KEY_BYTES = 16 << 20
#: Suffixes that are compared as strings at a time.
SORTED_AT_ONCE = 1 << 16

PART_SCHEMA = "doc_id bigint, first int, key bigint, starts int, text binary"
RANGE_SCHEMA = "doc_id bigint, first int, last int"


def sort_suffixes(text: bytes, eight: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in the order of the ``depth`` bytes that follow each.

    ``eight`` holds the eight bytes from each place on as one number. Large inputs are split by these numbers
    first, as often as needed, so that no more than ``2 * SORTED_AT_ONCE`` strings exist at a time.
    """
    done, waiting = [], [(starts, 0)]  # parts in reverse order, each with the number of bytes that are equal in it
    while waiting:
        starts, at = waiting.pop()
        if at >= depth or len(starts) <= 2 * SORTED_AT_ONCE:
            done.append(np.array(sorted(starts.tolist(), key=lambda i: text[i + at : i + depth]), np.int64))
            continue
        numbers = eight[starts + at]
        order = np.argsort(numbers, kind="stable")
        starts, numbers = starts[order], numbers[order]
        first = np.append(0, np.flatnonzero(numbers[1:] != numbers[:-1]) + 1)
        large = np.diff(np.append(first, len(starts))) > SORTED_AT_ONCE
        turn = first // SORTED_AT_ONCE
        cut = np.append(True, large[1:] | large[:-1] | (turn[1:] != turn[:-1]))
        parts = zip(np.split(starts, first[cut][1:]), (at + 8 * large[cut]).tolist())
        waiting.extend(reversed(list(parts)))
    return np.concatenate(done)


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """For each place, and the end: whether the suffix there is smaller than its successor."""
    turns = np.flatnonzero(text[1:] != text[:-1])  # a suffix compares with its successor where the byte changes
    rises = text[turns] < text[turns + 1]
    lengths = np.diff(np.concatenate([[-1], turns, [len(text)]]))
    return np.repeat(np.append(rises, False), lengths)


def _reached(wanted: np.ndarray, direct: np.ndarray, size: int) -> np.ndarray:
    """Places that the order of the ``wanted`` ones follows from: those up to the next directly sorted one."""
    until = np.append(direct, size)[np.searchsorted(direct, wanted)]
    edges = np.zeros(size + 2, np.int32)
    np.add.at(edges, wanted, 1)
    np.add.at(edges, until + 1, -1)
    return np.cumsum(edges, dtype=np.int32) > 0


def suffix_order(text: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The ``wanted`` positions of a text in the order of their suffixes, up to ``depth`` bytes."""
    size = len(text)
    smaller = _smaller_than_next(text)
    direct = np.flatnonzero(smaller)
    needed = _reached(wanted, direct, size)

    padded = np.concatenate([text, np.zeros(depth + 8, np.uint8)])
    eight = np.ndarray(size + depth, ">u8", padded, strides=(1,))
    direct = sort_suffixes(text.tobytes(), eight, direct[needed[direct]], depth)
    bounds = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]

    def induce(entries: np.ndarray, below: int) -> np.ndarray:
        """Hand each entry's predecessor to the bucket of its first byte; return those of bucket ``below``."""
        before = entries[entries > 0] - 1
        before = before[needed[before] & ~smaller[before]]
        first = text[before]
        same, other = before[first == below], before[first != below]
        other = other[np.argsort(text[other], kind="stable")]
        values, starts = np.unique(text[other], return_index=True)
        for value, part in zip(values, np.split(other, starts[1:])):
            induced[value].append(part)
        return same

    ranked = []
    induce(np.array([size]), -1)
    for value in range(256):
        wave = np.concatenate(induced[value]) if induced[value] else direct[:0]
        while len(wave):
            ranked.append(wave)
            wave = induce(wave, value)
        sorted_part = direct[bounds[value] : bounds[value + 1]]
        ranked.append(sorted_part)
        induce(sorted_part, value)
    order = np.concatenate(ranked)
    chosen = np.zeros(size + 1, bool)
    chosen[wanted] = True
    return order[chosen[order]]


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Length of the common prefix of each neighbouring pair in a suffix order, ``depth`` at most."""
    padded = np.concatenate([text, np.zeros(depth + 8, np.uint8)])
    eight = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    lengths = np.full(max(len(order) - 1, 0), depth, np.int64)
    for start in range(0, len(lengths), SORTED_AT_ONCE):
        alive = np.arange(start, min(start + SORTED_AT_ONCE, len(lengths)))
        for at in range(0, depth, 8):
            differ = eight[order[alive] + at] ^ eight[order[alive + 1] + at]
            ended = differ != 0
            low = differ[ended] & (~differ[ended] + np.uint64(1))
            lengths[alive[ended]] = np.minimum(at + np.log2(low.astype(np.float64)).astype(np.int64) // 8, depth)
            alive = alive[~ended]
    return lengths


def _compare(table: pa.Table, length: int) -> pa.Table:
    """Ranges of window starts in a group of stretches whose strings occur again in the group."""
    text, begins = text_buffer(table.column("text").combine_chunks())
    starts = table.column("starts").to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(len(starts)), starts)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(starts) - starts, starts)
    wanted = begins[owner] + inner
    order = suffix_order(text, wanted, length)
    equal = np.flatnonzero(common_prefixes(text, order, length) >= length)
    again = np.zeros(len(text) + 1, bool)
    again[order[equal]] = again[order[equal + 1]] = True
    hits = np.flatnonzero(again[wanted])
    new = np.ones(len(hits), bool)
    new[1:] = (hits[1:] != hits[:-1] + 1) | (owner[hits[1:]] != owner[hits[:-1]])
    head = hits[new]
    tail = hits[np.append(np.flatnonzero(new)[1:], len(hits)) - 1] if len(hits) else hits
    first = table.column("first").to_numpy()
    columns = [table.column("doc_id").to_numpy()[owner[head]], first[owner[head]] + inner[head], first[owner[tail]] + inner[tail]]
    return pa.table({n: pa.array(c).cast(t) for n, c, t in zip(("doc_id", "first", "last"), columns, (pa.int64(), pa.int32(), pa.int32()))})


def _parts(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Cut the listed stretches out of their texts."""
    for batch in slices(batches):
        rows = [
            (doc_id, r["first"], r["key"], r["last"] - r["first"] + 1, text[r["first"] : r["last"] + length])
            for doc_id, text, ranges in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "ranges")))
            for r in ranges or ()
        ]
        if rows:
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "first", "key", "starts", "text"])


def repeated_starts(docs: DataFrame, length: int = LENGTH, gram: int | None = None, key_bytes: int = KEY_BYTES) -> DataFrame:
    """``doc_id, first, last``: ranges of byte positions where strings start that start elsewhere too."""
    gram = gram or (length + 1) // 2
    symbols = lambda batch: (lambda data, begins: (byte_values(data), begins))(*text_buffer(batch.column("text")))
    found = materialize(repeated_runs(docs, symbols, length, gram, earlier=False), "repeated-runs")
    whole = found.where("repeated").select("doc_id", "first", "last")
    compare = found.where("compare")
    if gram == length:  # every window of a run is the same string
        return whole.union(compare.select("doc_id", "first", "last"))
    sizes = compare.groupBy("key").agg(F.sum(F.col("last") - F.col("first") + length).alias("bytes"))
    listed = with_ranges(docs, compare.select("doc_id", "first", "last", "key")).where("ranges is not null")
    parts = materialize(listed.mapInArrow(lambda batches: _parts(batches, length), PART_SCHEMA), "stretches")
    large = sizes.where(F.col("bytes") > key_bytes)
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    bucket = F.pmod("key", F.lit(int(total // ARRAY_BYTES) + 1))
    small = parts.join(large, "key", "left_anti").groupBy(bucket.alias("bucket"))
    ranges = whole.union(small.applyInArrow(lambda table: _compare(table, length), RANGE_SCHEMA))
    if large.isEmpty():
        return ranges
    split = parts.join(large.select("key"), "key", "left_semi").withColumn("part_id", F.xxhash64("doc_id", "first"))
    split = materialize(split, "split-stretches")
    deeper = repeated_starts(split.select(F.col("part_id").alias("doc_id"), "text"), length, (gram + length + 1) // 2, key_bytes)
    places = split.select("part_id", F.col("doc_id").alias("of"), F.col("first").alias("shift"))
    inner = deeper.join(places, F.col("doc_id") == F.col("part_id"))
    return ranges.union(inner.select("of", F.col("first") + F.col("shift"), F.col("last") + F.col("shift")))


def _remove(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
    for batch in slices(batches):
        removed, kept = [], []
        for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
            text, spans = text or b"", []
            for first, last in sorted((r["first"], r["last"] + length) for r in ranges or ()):
                if spans and first <= spans[-1]["last"]:
                    spans[-1]["last"] = max(spans[-1]["last"], last)
                else:
                    spans.append({"first": first, "last": last})
            edges = [0, *(at for s in spans for at in (s["first"], s["last"])), len(text)]
            removed.append(spans)
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(removed, span), pa.array(kept, pa.binary())], ["doc_id", "removed", "kept_text"]
        )


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, key_bytes: int = KEY_BYTES) -> DataFrame:
    """``doc_id, removed, kept_text``: byte spans taken out of every text, and the bytes that remain."""
    listed = with_ranges(docs, repeated_starts(docs, length, key_bytes=key_bytes))
    schema = "doc_id bigint, removed array<struct<first: bigint, last: bigint>>, kept_text binary"
    return listed.mapInArrow(lambda batches: _remove(batches, length), schema)

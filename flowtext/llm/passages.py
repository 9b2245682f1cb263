"""Find where windows of a fixed length may occur again, for texts of any number and size.

Comparing every window of a corpus would move more data than the corpus itself. Instead,
each window is represented by the least hash among its short ``gram``-symbol parts.
Neighbouring windows mostly share it, so a text falls into runs of windows with one key,
and equal windows always lie in runs with equal keys. Only a run's key and a hash of its
whole content are exchanged, packed into arrays for each bucket of keys.

Most repeats are settled there: runs with equal content repeat as a whole. Where runs
share a key but differ, some of their windows may still be equal; those runs are returned
for a closer look. A content that many texts share costs one entry for each slice of
documents, not one for each document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtext.llm.joins import flag_members
from flowtext.llm.windows import mix, range_hashes, slices, sliding_min, window_hashes
from flowtext.workspace import materialize

#: Text bytes for each bucket of the exchange: a bucket's runs fit into a task's memory with ease.
BUCKET_BYTES = 24 << 20
_LOW = np.uint64((1 << 32) - 1)

_ARRAYS = {
    "doc": pa.int64(), "first": pa.int32(), "last": pa.int32(), "key": pa.int64(), "content": pa.int64(),
    "copies": pa.int32(), "again": pa.bool_(),
}
#: Only needed where one run stands for others; left out when the earliest document decides.
_OF_COPIES = ("copies", "again")
_PACKED = (
    "bucket int, settled boolean, doc array<bigint>, first array<int>, last array<int>, key array<bigint>, "
    "content array<bigint>, copies array<int>, again array<boolean>"
)
RUN_SCHEMA = "doc_id bigint, first int, last int, key bigint, repeated boolean, compare boolean"

#: Turns a record batch into symbols (64-bit values) and where each text's symbols begin.
Symbols = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def runs(symbols: np.ndarray, begins: np.ndarray, window: int, gram: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring windows with one key, as arrays.

    ``first`` and ``last`` are the first and last window starts within the text, ``doc`` its
    index; ``again`` marks runs that may repeat a window within themselves.
    """
    hashes = mix(window_hashes(symbols, gram))
    least = sliding_min((hashes & ~_LOW) | np.arange(len(hashes), dtype=np.uint64), window - gram + 1)
    owner = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    starts = np.flatnonzero(np.arange(len(least)) + window <= begins[1:][owner[: len(least)]])
    place = (least[starts] & _LOW).astype(np.int64)
    key = hashes[place]
    new = np.ones(len(starts), bool)
    new[1:] = (key[1:] != key[:-1]) | (starts[1:] != starts[:-1] + 1)
    head = np.flatnonzero(new)
    tail = np.append(head[1:], len(starts))[: len(head)] - 1
    moved = np.concatenate([[0], np.cumsum(place[1:] != place[:-1])]) if len(place) else place
    first, last = starts[head], starts[tail]
    doc = owner[first]
    return {
        "doc": doc,
        "first": first - begins[doc],
        "last": last - begins[doc],
        "key": key[head].view(np.int64),
        "content": range_hashes(symbols, first, last + window).view(np.int64),
        "again": moved[tail] > moved[head],
    }


def _groups(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A stable order that brings equal values together, the start of each group in it, and each place's group."""
    order = np.lexsort(columns[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[order][1:] != c[order][:-1]
    return order, np.flatnonzero(new), np.cumsum(new) - 1


def _pack(
    batches: Iterable[pa.RecordBatch], symbols: Symbols, window: int, gram: int, buckets: int, earlier: bool
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = runs(*symbols(batch), window, gram)
        if not len(found["doc"]):
            continue
        doc = found["doc"] = batch.column("doc_id").to_numpy(zero_copy_only=False)[found["doc"]]
        order, start, group = _groups(found["key"], found["content"])
        settled = np.ones(len(doc), bool)
        found["copies"] = np.ones(len(doc), np.int32)
        if earlier:  # later documents of the slice repeat its earliest one with this content
            settled[order] = doc[order] > np.minimum.reduceat(doc[order], start)[group]
        else:  # one run stands for all of the slice with its content
            settled[order[start]] = False
            found["copies"][order] = np.bincount(group)[group]
        bucket = mix(np.where(settled, doc, found["key"]).view(np.uint64)) % np.uint64(buckets)
        order, start, _ = _groups(settled, bucket)
        offsets = pa.array(np.append(start, len(order)).astype(np.int32))
        columns = [pa.array(bucket[order][start].astype(np.int32)), pa.array(settled[order][start])]
        for k, t in _ARRAYS.items():
            left_out = earlier and k in _OF_COPIES
            columns.append(pa.nulls(len(start), pa.list_(t)) if left_out else pa.ListArray.from_arrays(offsets, pa.array(found[k][order]).cast(t)))
        yield pa.RecordBatch.from_arrays(columns, ["bucket", "settled", *_ARRAYS])


def _settle(table: pa.Table, earlier: bool) -> pa.Table:
    """Decide for every run of a bucket whether it repeats, and whether it must be compared."""
    pa.default_memory_pool().release_unused()  # of the bucket before
    table = table.combine_chunks()
    runs_ = {k: pc.list_flatten(table.column(k)).to_numpy() for k in _ARRAYS}
    repeated = np.repeat(table.column("settled").to_numpy(), pc.list_value_length(table.column("doc")).to_numpy())
    compare = np.zeros(len(repeated), bool)
    rest = np.flatnonzero(~repeated)
    if len(rest):
        order, start, group = _groups(*(runs_[k][rest] for k in ("key", "content", "doc")))
        rest = rest[order]
        _, start, group = _groups(runs_["key"][rest], runs_["content"][rest])
        _, _, of_key = _groups(runs_["key"][rest])
        contested = np.bincount(of_key[start])[of_key] > 1
        if earlier:
            again = runs_["doc"][rest] > runs_["doc"][rest][start][group]
            compare[rest] = contested & ~again
        else:
            again = np.add.reduceat(runs_["copies"][rest].astype(np.int64), start)[group] > 1
            chosen = np.zeros(len(rest), bool)
            chosen[start] = True
            compare[rest] = chosen & (contested | runs_["again"][rest])
        repeated[rest] = again
    used = repeated | compare
    columns = {"doc_id": "doc", "first": "first", "last": "last", "key": "key"}
    return pa.table({k: runs_[v][used] for k, v in columns.items()} | {"repeated": repeated[used], "compare": compare[used]})


def repeated_runs(docs: DataFrame, symbols: Symbols, window: int, gram: int, earlier: bool) -> DataFrame:
    """Runs of window starts that repeat or must be compared (see :data:`RUN_SCHEMA`).

    ``repeated``: every window of the run also starts elsewhere; with ``earlier``, in a document
    with a smaller id. ``compare``: the run shares its key with different ones (or with itself).
    With ``earlier`` all such runs that are not yet repeated are listed, else one of each content.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(total // BUCKET_BYTES) + 1
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text")).where("doc_id is not null")
    packed = texts.mapInArrow(lambda batches: _pack(batches, symbols, window, gram, buckets, earlier), _PACKED)
    return packed.groupBy("bucket").applyInArrow(lambda table: _settle(table, earlier), RUN_SCHEMA)


def with_ranges(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """``doc_id, text, ranges`` for every row of ``docs``; ``ranges`` has ``doc_id`` and two numbers.

    Texts without ranges (NULL) stay where they are; only the others are shuffled to meet theirs.
    """
    numbers = [c for c in ranges.columns if c != "doc_id"]
    listed = materialize(ranges.groupBy("doc_id").agg(F.collect_list(F.struct(*numbers)).alias("ranges")), "text-ranges")
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    h = F.xxhash64("doc_id").alias("h")
    tested = flag_members(texts.select("*", h), listed.select(h), "listed").drop("h")
    plain = tested.where(~F.col("listed")).select("doc_id", "text", F.lit(None).cast(listed.schema["ranges"].dataType).alias("ranges"))
    return plain.union(tested.where("listed").drop("listed").join(listed, "doc_id", "left"))

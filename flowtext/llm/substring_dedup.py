"""Remove passages that an earlier document already has.

A window is ``length`` consecutive words. Every word goes that is covered by a window whose
words also start, in the same order, in a document with a smaller ``doc_id``. Windows are
judged on the input and may overlap.

The search doubles the length level by level. Windows of about half the length are looked
up first; those that occur in one document only are out, and only around the others are
windows of the full length compared. Most of these are settled together, as parts of
longer runs of text that repeat as a whole.

Words are runs of characters other than the space and the control characters tab to
carriage return, taken unchanged. NULL texts have no words. Rows with one ``doc_id`` must
have one text; each of them gets the same result. A row without an id is not compared and stays whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtext.llm.joins import join_groups
from flowtext.llm.passages import repeated_runs, with_ranges
from flowtext.llm.windows import mix, slices, text_buffer, window_hashes, words
from flowtext.workspace import materialize

LENGTH = 13


def _word_symbols(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    found = words(*text_buffer(batch.column("text")))
    return found.hashes, found.first


def _windows(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Hashes of the windows that start within the listed ranges."""
    for batch in slices(batches):
        hashes, begins = _word_symbols(batch)
        hashes = mix(window_hashes(hashes, length)).view(np.int64)
        ranges = batch.column("ranges")
        inner = ranges.flatten()
        counts = pa.compute.list_value_length(ranges).to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(batch.num_rows), counts.astype(np.int64))
        first, last = (inner.field(c).to_numpy().astype(np.int64) for c in ("first", "last"))
        sizes = last - first + 1
        at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        owner = np.repeat(owner, sizes)
        ids = batch.column("doc_id").to_numpy()[owner]
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(at.astype(np.int32)), pa.array(hashes[begins[owner] + at])], ["doc_id", "at", "window"])


def repeated_windows(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, first, last``: ranges of words where windows start that an earlier document has."""
    found = materialize(repeated_runs(docs, _word_symbols, length, (length + 1) // 2, earlier=True), "repeated-runs")
    whole = found.where("repeated").select("doc_id", "first", "last")
    listed = with_ranges(docs, found.where("compare").select("doc_id", "first", "last")).where("ranges is not null")
    windows = materialize(listed.mapInArrow(lambda batches: _windows(batches, length), "doc_id bigint, at int, window bigint"), "windows")
    earliest = windows.groupBy("window").agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"), F.count(F.lit(1)).alias("rows")
    )
    earliest = materialize(earliest.where("earliest < latest"), "repeated-windows")
    later = join_groups(windows, earliest, "window", "rows").where("doc_id > earliest")
    return whole.union(later.select("doc_id", "at", F.col("at").alias("end")))


def _remove(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        counts, removed, kept = [], [], []
        for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
            found = (text or b"").split()
            counts.append(len(found))
            if ranges:
                edges = np.zeros(len(found) + 1, np.int64)
                np.add.at(edges, [r["first"] for r in ranges], 1)
                np.add.at(edges, [r["last"] + length for r in ranges], -1)
                free = np.cumsum(edges[:-1]) == 0
                found = [w for w, keep in zip(found, free.tolist()) if keep]
            removed.append(counts[-1] - len(found))
            kept.append(b" ".join(found))
        arrays = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_known_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text``: every text without the passages of earlier documents.

    The kept words are joined by single spaces.
    """
    listed = with_ranges(docs, repeated_windows(docs, length))
    schema = "doc_id bigint, n_words bigint, n_removed bigint, kept_text string"
    return listed.mapInArrow(lambda batches: _remove(batches, length), schema)

"""Align the tokens of two tokenizers, and find out which of their tokens usually go together.

Both tokenizers cut the same bytes. Wherever a token of each ends, the text is cut into
groups; all tokens of the first (A) and the second (B) tokenizer within a group are linked.
Over the corpus, each pair of ids counts the documents that have it linked.

The ends of A's and B's tokens are two sorted lists, merged along a path. Binary searches on
evenly spaced diagonals divide the path into pieces of equal work that are merged on their
own; an end that both lists share may fall on a border, where the pieces are stitched. Neither
tokenizer joins anything across a space that follows another character, so texts are cut
there, and workers remember the groups of the parts they have met.

Counts of the most frequent pairs are sent to all tasks in a table of fixed size. A document's
other pairs are few; they are joined with the counts, so that every count is exact.

A text that is NULL or empty, or that B does not give back byte for byte, has no tokens.
Rows that repeat a document count as documents of their own. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from flowtext.llm.windows import slices, text_buffer
from flowtext.workspace import materialize

#: Ends of tokens in each piece of the merge path.
PIECE_WORK = 1 << 16
#: Pairs in the table that all tasks get, 12 bytes each.
TABLE_PAIRS = 1 << 20
#: Parts of texts that a worker remembers.
CACHE_SIZE = 400_000
#: Pairs whose document counts a task gathers before it passes them on.
GATHERED_PAIRS = 1 << 21
#: Groups with more links than this are linked by their distinct ids.
LARGE_GROUP = 1 << 12

_CUT = re.compile(r"(?<=\S) ")
_RUN_OF_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}] "

ALIGNED = (
    "row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
    "pairs array<bigint>, times array<bigint>"
)


def merge_path(a: np.ndarray, b: np.ndarray, work: int = PIECE_WORK) -> tuple[np.ndarray, np.ndarray]:
    """Where to divide two sorted lists so that each piece has ``work`` elements of both together.

    Of equal elements, those of ``a`` come first.
    """
    diagonal = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (low < high).any():
        open_ = np.flatnonzero(low < high)
        middle = (low[open_] + high[open_]) // 2
        taken = a[middle] <= b[diagonal[open_] - middle - 1]
        low[open_] = np.where(taken, middle + 1, low[open_])
        high[open_] = np.where(taken, high[open_], middle)
    return low, diagonal - low


def common_ends(a: np.ndarray, b: np.ndarray, work: int = PIECE_WORK) -> np.ndarray:
    """Elements that two strictly rising lists share, found piece by piece."""
    i, j = merge_path(a, b, work)
    found = []
    for k in range(len(i) - 1):
        if k and i[k] and j[k] < len(b) and a[i[k] - 1] == b[j[k]]:  # one end on either side of the border
            found.append(b[j[k] : j[k] + 1])
        found.append(np.intersect1d(a[i[k] : i[k + 1]], b[j[k] : j[k + 1]], assume_unique=True))
    return np.concatenate(found) if found else a[:0]


def _links(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of all groups as ``times << 32 | a << 16 | b``, and how many entries each group has."""
    large = np.flatnonzero(size_a * size_b > LARGE_GROUP)
    entries = size_a * size_b
    first_a, first_b = np.cumsum(size_a) - size_a, np.cumsum(size_b) - size_b
    blocks = []
    for g in large:
        ids_a, times_a = np.unique(a[first_a[g] : first_a[g] + size_a[g]], return_counts=True)
        ids_b, times_b = np.unique(b[first_b[g] : first_b[g] + size_b[g]], return_counts=True)
        blocks.append((((times_a[:, None] * times_b) << 32) | (ids_a[:, None] << 16) | ids_b).ravel())
        entries[g] = len(blocks[-1])
    ends, small = np.cumsum(entries), entries.copy()
    small[large] = 0
    group = np.repeat(np.arange(len(entries)), small)
    at = np.arange(len(group)) - np.repeat(np.cumsum(small) - small, small)
    links = np.empty(ends[-1] if len(ends) else 0, np.int64)
    place = at + (ends - entries)[group]
    links[place] = (1 << 32) | (a[first_a[group] + at // size_b[group]] << 16) | b[first_b[group] + at % size_b[group]]
    for g, block in zip(large, blocks):
        links[ends[g] - entries[g] : ends[g]] = block
    return links, entries


class TokenAligner:
    """Groups and links of texts under two tokenizers, with a memory of parts of texts."""

    def __init__(self, definition: str, model: bytes):
        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = SentencePieceProcessor(model_proto=model)
        vocabulary = self.a.get_vocab(with_added_tokens=True)
        self.width_a = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for entry, i in vocabulary.items():
            self.width_a[i] = len(entry)  # byte-level entries have one letter for each byte
        self.bytes_b = [self._bytes(i) for i in range(self.b.get_piece_size())]
        self.width_b = np.array([len(p) for p in self.bytes_b])
        if max(len(self.width_a), len(self.width_b)) > 1 << 16:
            raise ValueError("token ids above 65535 are not supported")
        names = [f"{i}{end}" for size, ends in ((len(self.width_a), ",|"), (len(self.width_b), ",;")) for end in ends for i in range(size)]
        self.names = pa.array(names, pa.large_binary())
        self.space = self.b.piece_to_id("▁")
        self.parts: dict[bytes, tuple[bytes, bytes, bytes]] = {}

    def _bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    @staticmethod
    @lru_cache(maxsize=1)
    def shared(definition: str, model: bytes) -> TokenAligner:
        """The aligner of this Python worker."""
        return TokenAligner(definition, model)

    def _learn(self, parts: list[bytes]) -> None:
        """Remember ``(groups, links, sizes)`` of parts that each follow a space; ``sizes`` is empty where B differs."""
        texts = [p.decode() for p in parts]
        ids_b = [ids or [self.space] for ids in self.b.encode(texts, num_threads=1)]
        same = [b"".join([self.bytes_b[i] for i in ids]) == b" " + p for ids, p in zip(ids_b, parts)]
        self.parts.update((p, (b"", b"", b"")) for p, ok in zip(parts, same) if not ok)
        parts, texts, ids_b = ([x for x, ok in zip(values, same) if ok] for values in (parts, texts, ids_b))
        if not parts:
            return
        ids_a = [e.ids for e in self.a.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]
        a, b = (np.fromiter((i for ids in found for i in ids), np.int64) for found in (ids_a, ids_b))
        ends_a, ends_b = np.cumsum(self.width_a[a]), np.cumsum(self.width_b[b])
        cuts = common_ends(ends_a, ends_b)
        last_a, last_b = np.searchsorted(ends_a, cuts) + 1, np.searchsorted(ends_b, cuts) + 1
        size_a, size_b = np.diff(last_a, prepend=0), np.diff(last_b, prepend=0)
        links, entries = _links(a, b, size_a, size_b)

        closes_a, closes_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        closes_a[last_a - 1] = closes_b[last_b - 1] = 1
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(last_b - size_b, size_a)] = a + closes_a * len(self.width_a)
        order[np.arange(len(b)) + np.repeat(last_a, size_b)] = b + closes_b * len(self.width_b) + 2 * len(self.width_a)
        written = self.names.take(pa.array(order))
        _, starts, names = written.buffers()
        starts = np.frombuffer(starts, np.int64, len(order) + 1)

        part_ends = np.cumsum([len(p) + 1 for p in parts])
        groups = np.searchsorted(cuts, part_ends) + 1  # a part ends where both of its last tokens do
        until = np.append(0, groups)
        names_at = starts[np.append(0, last_a + last_b)[until]].tolist()
        links_at = (8 * np.append(0, np.cumsum(entries))[until]).tolist()
        sizes = np.stack([np.diff(np.append(0, last)[until]) for last in (last_a, last_b)] + [np.diff(until)], axis=1).astype(np.int64)
        names, links, sizes = names.to_pybytes(), links.tobytes(), sizes.tobytes()
        for i, part in enumerate(parts):
            self.parts[part] = names[names_at[i] : names_at[i + 1]], links[links_at[i] : links_at[i + 1]], sizes[24 * i : 24 * i + 24]

    def _split(self, texts: pa.Array) -> pa.Array:
        """Texts cut at spaces that follow another character."""
        if pc.any(pc.match_substring_regex(texts, _RUN_OF_SPACE)).as_py():
            return pa.array([_CUT.split(t) for t in texts.to_pylist()], pa.list_(pa.large_string()))
        return pc.split_pattern(texts, " ")

    def align(self, texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """For each text ``n_a, n_b, n_groups`` and a digest of its groups; then the owners and values of all links."""
        data, offsets = text_buffer(texts)
        count = len(offsets) - 1
        texts = pa.LargeStringArray.from_buffers(count, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data.tobytes()))
        split = self._split(texts)
        found = split.flatten().dictionary_encode()
        lengths = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        parts = [p or b"" for p in found.dictionary.cast(pa.large_binary()).to_pylist()]
        if len(self.parts) > CACHE_SIZE:
            self.parts.clear()
        self._learn([p for p in parts if p not in self.parts])
        known = [self.parts[p] for p in parts]
        edges = np.append(0, np.cumsum(lengths))
        owner = np.repeat(np.arange(count), lengths)
        index = found.indices.to_numpy()

        sizes = np.frombuffer(b"".join([s or bytes(24) for _, _, s in known]), np.int64).reshape(-1, 3)
        broken = np.array([not s for _, _, s in known], bool)
        valid = np.diff(offsets) > 0
        valid[owner[broken[index]]] = False
        totals = np.stack([np.bincount(owner, sizes[index, i], count) for i in range(3)], axis=1).astype(np.int64) * valid[:, None]

        names, starts = _gather([g for g, _, _ in known], found.indices)
        cuts = starts[edges].tolist()
        digests = [hashlib.sha256(names[x : y - 1]).hexdigest() if ok else "" for x, y, ok in zip(cuts, cuts[1:], valid.tolist())]
        links, starts = _gather([x for _, x, _ in known], found.indices)
        links, owners = np.frombuffer(links, np.int64), np.repeat(np.arange(count), np.diff(starts[edges]) // 8)
        return totals, digests, owners[valid[owners]], links[valid[owners]]


def _gather(values: list[bytes], index: pa.Array) -> tuple[bytes, np.ndarray]:
    """The chosen values one after the other, and where each begins."""
    ends = np.append(0, np.cumsum(np.fromiter(map(len, values), np.int64, len(values))))
    table = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(values), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(b"".join(values))]
    )
    taken = table.take(index)
    _, starts, data = taken.buffers()
    return data.to_pybytes() if data else b"", np.frombuffer(starts, np.int64, len(taken) + 1)


def _pairs_of_texts(owners: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of each text, in order: owner, pair, and the number of links."""
    times = links >> 32
    key = (owners << 32) | (links & 0xFFFFFFFF)
    if (times == 1).all():
        key, total = np.unique(key, return_counts=True)
    else:
        key, place = np.unique(key, return_inverse=True)
        total = np.zeros(len(key), np.int64)
        np.add.at(total, place, times)
    return key >> 32, key & 0xFFFFFFFF, total


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.astype(np.int64)))


def aligned_texts(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Sizes, a digest of the groups, and the distinct pairs of every text, as :data:`ALIGNED`.

    Rows without a ``row`` hold the numbers of documents with each pair, one or more for each task.
    """
    with open(path_b, "rb") as model:
        shared = docs.sparkSession.sparkContext.broadcast((Tokenizer.from_file(path_a).to_str(), model.read()))

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = TokenAligner.shared(*shared.value)
        waiting: list[np.ndarray] = []
        held, counts = np.empty(0, np.int64), np.empty(0, np.int64)

        def settle() -> None:
            nonlocal held, counts
            held, place = np.unique(np.concatenate([held, *waiting]), return_inverse=True)
            weights = np.concatenate([counts, np.ones(len(place) - len(counts), np.int64)])
            counts = np.bincount(place, weights, len(held)).astype(np.int64)
            waiting.clear()

        def passed_on() -> pa.RecordBatch:
            offsets = np.append(np.arange(0, len(held), 1 << 16), len(held))
            empty = [pa.nulls(len(offsets) - 1, t) for t in [pa.int64()] * 6 + [pa.string()]]
            return pa.RecordBatch.from_arrays([*empty, _lists(held, offsets), _lists(counts, offsets)], names)

        names = [c.split()[0] for c in ALIGNED.split(", ")]
        for batch in slices(batches):
            totals, digests, owners, links = aligner.align(batch.column("text"))
            n_links = np.bincount(owners, links >> 32, batch.num_rows).astype(np.int64)
            owner, pairs, times = _pairs_of_texts(owners, links)
            waiting.append(pairs)
            offsets = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            columns = [*map(pa.array, totals.T.copy()), pa.array(n_links), pa.array(digests, pa.string()), _lists(pairs, offsets), _lists(times, offsets)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), *columns], names)
            if sum(map(len, waiting)) > GATHERED_PAIRS:
                settle()
                if len(held) > GATHERED_PAIRS:
                    yield passed_on()
                    held = counts = np.empty(0, np.int64)
        if waiting or len(held):
            settle()
            yield passed_on()

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(align, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, documents`` for every pair of ids, ``a << 16 | b``."""
    found = aligned.where("row is null").select(F.explode(F.arrays_zip("pairs", "times")).alias("p"))
    return found.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("documents"))


def _frequent(counts: DataFrame, size: int) -> DataFrame:
    """The most frequent pairs, at most ``size`` of them."""
    step = F.floor(16 * F.log2("documents"))
    left, least = size, None
    for r in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():  # under a thousand steps
        left -= r["count"]
        if left < 0:
            break
        least = r["step"]
    return counts.where(F.lit(False) if least is None else step >= least)


SCORED = (
    "row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
    "n_best bigint, count_sum bigint, pairs array<bigint>, times array<bigint>"
)


def align_tokens(docs: DataFrame, path_a: str, path_b: str, table_pairs: int = TABLE_PAIRS) -> DataFrame:
    """One row for each text: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.

    ``path_a`` is a byte-level tokenizer for the tokenizers library, ``path_b`` a sentencepiece
    model that puts a space before each text. ``count_sum`` adds up the document counts of all
    links, ``n_best`` counts links whose B id is the one most often linked with their A id.
    """
    aligned = materialize(aligned_texts(docs, path_a, path_b), "aligned-texts")
    counts = materialize(pair_counts(aligned), "pair-counts")
    best = counts.groupBy(F.shiftright("pair", 16).alias("a")).agg(F.max("documents").alias("most"))  # a row for each id at most
    top = np.zeros(1 << 16, np.int64)
    for r in best.collect():
        top[r["a"]] = r["most"]
    table = _frequent(counts, table_pairs).toArrow()
    pairs, documents = (table.column(c).to_numpy() for c in ("pair", "documents"))
    order = np.argsort(pairs)
    shared = docs.sparkSession.sparkContext.broadcast((pairs[order].astype(np.uint32), documents[order], top))
    names = [c.split()[0] for c in SCORED.split(", ")]

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, documents, top = shared.value
        for batch in batches:
            lists = batch.column("pairs")
            sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
            pairs, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy()
            owner = np.repeat(np.arange(batch.num_rows), sizes)
            at = np.searchsorted(known, pairs.astype(np.uint32))
            hit = at < len(known)
            hit[hit] = known[at[hit]] == pairs[hit]
            count = documents[at[hit]]
            total, best = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(total, owner[hit], times[hit] * count)
            np.add.at(best, owner[hit], times[hit] * (count == top[pairs[hit] >> 16]))
            offsets = np.searchsorted(owner[~hit], np.arange(batch.num_rows + 1))
            rest = [_lists(pairs[~hit], offsets), _lists(times[~hit], offsets)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names[:7]), pa.array(best), pa.array(total), *rest], names)

    scored = materialize(aligned.where("row is not null").mapInArrow(score, SCORED), "scored-texts")
    rare = scored.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select("row", "p.pairs", "p.times")
    most = F.broadcast(best.withColumnRenamed("a", "of_a"))
    rare = rare.join(counts, rare["pairs"] == counts["pair"]).join(most, F.shiftright("pairs", 16) == F.col("of_a"))
    rare = rare.groupBy(F.col("row").alias("rare_row")).agg(
        F.sum(F.col("times") * F.col("documents")).alias("rare_sum"),
        F.sum(F.when(F.col("documents") == F.col("most"), F.col("times")).otherwise(0)).alias("rare_best"),
    )
    joined = scored.join(rare, F.col("row") == F.col("rare_row"), "left")
    plus = lambda known, more: (F.col(known) + F.coalesce(F.col(more), F.lit(0))).cast("bigint").alias(known)
    return joined.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", plus("n_best", "rare_best"), plus("count_sum", "rare_sum"), "groups_sha256"
    )

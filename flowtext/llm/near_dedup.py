"""Find near copies: documents whose sets of word shingles overlap strongly.

Two documents are linked when their Jaccard similarity reaches a limit, and everything
reachable over links is one component, named after its smallest ``doc_id``.

Candidates come from tensored banding. Two small collections of MinHash bands are
computed for each document, and every pair of a band from the first and one from the
second makes a table key; ``2 * BANDS`` bands give ``BANDS ** 2`` tables, so about a
square root of the usual number of MinHashes is computed. A band that no other document
has cannot be part of a shared key, so only shared bands are paired. Documents that share a key are
not paired with each other but with the key's leader, the member that shares the most
keys with others: the text that a group was copied from. Members that do not match their
leader are grouped anew by one more band, where the next leader is found, until none are
left. All candidates are verified on the full sets before they count as links.

Leaders alone do not show every link: where texts share a template, two may match each other
but not their leader. All documents that met under a leader with an unmatched member are
therefore compared once more, without chance: similar sets must share one of their rarest
shingles, so pairs of different components that do are verified as well.

Documents with equal sets form a class first, and only one of each class is compared. A
text with fewer words than a shingle is one shingle; one without words has an empty set
and no links. Rows that repeat a ``doc_id`` count as one document;
a row without an id is kept and not compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtext.llm.windows import mix, slices, text_buffer, window_hashes, words
from flowtext.workspace import materialize

SHINGLE_WORDS = 5
#: Bands in each of the two collections, and MinHashes in a band. At a similarity of 0.85 a pair
#: shares a table key with a probability of 0.99998; every similar pair that shares one ends up connected.
BANDS = 12
BAND_HASHES = 3

SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, set_hash bigint, bands array<bigint>"


def _shingles(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and where each text's begin."""
    found = words(*text_buffer(batch.column("text")), lower=True)
    counts = np.diff(found.first)
    starts = np.flatnonzero(found.windows_inside(size))
    hashes, owner = mix(window_hashes(found.hashes, size)[starts]), found.text_of()[starts]
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = [mix(window_hashes(found.hashes[found.first[i] : found.first[i + 1]], int(counts[i])) + np.uint64(counts[i])) for i in short]
    hashes, owner = np.concatenate([hashes, *whole]), np.concatenate([owner, short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    return hashes, np.searchsorted(owner, np.arange(len(counts) + 1))


def sketches(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """Shingle count, a hash of the whole shingle set and the MinHash bands of every document."""
    seeds = mix(np.arange(1, 2 * BANDS * BAND_HASHES + 1, dtype=np.uint64) << np.uint64(32))

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, first = _shingles(batch, size)
            filled = np.flatnonzero(np.diff(first))
            bands = np.zeros((batch.num_rows, 2 * BANDS), np.uint64)
            sets = np.zeros(batch.num_rows, np.uint64)
            if len(filled):
                sets[filled] = np.add.reduceat(mix(hashes), first[filled])
                for i, seed in enumerate(seeds):
                    least = np.minimum.reduceat((hashes ^ seed) * np.uint64(0x9FB21C651E98DF25), first[filled])
                    band = bands[:, i // BAND_HASHES]
                    band[filled] = mix(band[filled] + least)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(first).astype(np.int64)),
                    pa.array(sets.view(np.int64)),
                    pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), 2 * BANDS).cast(pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_hash", "bands"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(sketch, SKETCH_SCHEMA)


def shingle_sets(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, shingles``: the distinct shingle hashes of every document."""

    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, first = _shingles(batch, size)
            sets = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sets], ["doc_id", "shingles"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(collect, "doc_id bigint, shingles array<bigint>")


def _table_keys(classes: DataFrame) -> DataFrame:
    """``doc_id, key`` for each pair of bands, one of either collection, that both occur elsewhere as well."""
    bands = classes.select(F.col("class_id").alias("doc_id"), F.posexplode("bands").alias("place", "band"))
    shared = bands.groupBy("place", "band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    found = bands.join(shared, ["place", "band"]).groupBy("doc_id").agg(F.collect_list(F.struct("place", "band")).alias("found"))
    found = materialize(found, "shared-bands")
    left = found.select("doc_id", "found", F.explode(F.filter("found", lambda b: b["place"] < BANDS)).alias("left"))
    pairs = left.select("doc_id", "left", F.explode(F.filter("found", lambda b: b["place"] >= BANDS)).alias("right"))
    return pairs.select("doc_id", F.xxhash64("left.place", "left.band", "right.place", "right.band").alias("key"))


def _with_leaders(members: DataFrame) -> DataFrame:
    """Add each key's leader to ``key, doc_id, weight``; keys with one member are left out.

    Of keys with the same members one is enough: all would have the same leader, and the
    same groups after it.
    """
    leaders = members.groupBy("key").agg(
        F.max_by("doc_id", F.struct("weight", -F.col("doc_id"))).alias("leader"),
        F.count(F.lit(1)).alias("members"),
        F.bit_xor(F.xxhash64("doc_id")).alias("member_hash"),
    )
    chosen = leaders.where("members > 1").groupBy("leader", "members", "member_hash").agg(F.min("key").alias("key"))
    return members.join(chosen.select("key", "leader"), "key")


def _verified(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Add ``linked`` to ``leader, doc_id``: whether the full sets are similar enough, in percent."""
    a, b = F.col("a.shingles"), F.col("b.shingles")
    common = F.size(F.array_intersect(a, b))
    joined = pairs.join(sets.alias("a"), F.col("leader") == F.col("a.doc_id")).join(
        sets.alias("b"), pairs["doc_id"] == F.col("b.doc_id")
    )
    linked = 100 * common >= similarity * (F.size(a) + F.size(b) - common)
    return joined.select("leader", pairs["doc_id"], linked.alias("linked"))


def _links_between(members: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """All links ``a, b`` between different components of ``members`` (``doc_id, component_id``).

    Shingles are put in one order: first those within a single component, then from rare to
    frequent. The first shingle that two similar sets share then comes early in both, and
    enough shingles must follow it in either.
    """
    shingles = sets.join(members, "doc_id").select(
        "doc_id", "component_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")
    )
    spread = shingles.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("docs"), F.min("component_id").alias("low"), F.max("component_id").alias("high")
    )
    found = shingles.join(spread.where("low < high").select("shingle", "docs"), "shingle").groupBy("doc_id", "component_id", "n")
    found = found.agg(F.sort_array(F.collect_list(F.struct("docs", "shingle"))).alias("found"))
    placed = found.select("doc_id", "component_id", "n", (F.col("n") - F.size("found")).alias("before"), F.posexplode("found"))
    left = (F.col("n") - F.col("before") - F.col("pos")).alias("left")  # shingles from this one on
    early = placed.select("doc_id", "component_id", "n", "col.shingle", left).where(100 * F.col("left") >= similarity * F.col("n"))
    early = materialize(early, "early-shingles")
    smaller = early.where((100 + similarity) * F.col("left") >= 2 * similarity * F.col("n"))
    a, b = early.alias("a"), smaller.alias("b")
    pairs = a.join(
        b,
        (F.col("a.shingle") == F.col("b.shingle"))
        & (F.col("a.component_id") != F.col("b.component_id"))
        & (F.struct("b.n", "b.doc_id") < F.struct("a.n", "a.doc_id"))
        & ((100 + similarity) * F.least("a.left", "b.left") >= similarity * (F.col("a.n") + F.col("b.n"))),
    )
    pairs = pairs.select(F.col("a.doc_id").alias("leader"), F.col("b.doc_id").alias("doc_id")).distinct()
    return _verified(pairs, sets, similarity).where("linked").select(F.col("leader").alias("a"), F.col("doc_id").alias("b"))


def connected(links: DataFrame) -> DataFrame:
    """``doc_id, component_id`` for every document in links ``a, b``: the smallest id it reaches.

    In each round every document takes the smallest label among its neighbours and then
    that label's own, so the rounds grow with the logarithm of a component's diameter.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    both = materialize(both, "links")
    labels = materialize(both.groupBy(F.col("a").alias("doc_id")).agg(F.least(F.first("a"), F.min("b")).alias("component_id")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["doc_id"]).groupBy(both["a"].alias("near_id")).agg(F.min("component_id").alias("near"))
        least = labels.join(near, F.col("doc_id") == F.col("near_id")).select(
            "doc_id", F.col("component_id").alias("old"), F.least("component_id", "near").alias("mid")
        )
        jump = labels.select(F.col("doc_id").alias("mid"), F.col("component_id").alias("far"))
        moved = materialize(least.join(jump, "mid").select("doc_id", "old", F.least("mid", "far").alias("component_id")), "labels")
        labels = moved.select("doc_id", "component_id")
        if moved.where("old != component_id").isEmpty():
            return labels


def near_copies(docs: DataFrame, similarity: int = 85, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row; ``similarity`` is in percent."""
    known = materialize(sketches(docs, size), "sketches")
    classes = known.where("n_shingles > 0").groupBy("n_shingles", "set_hash").agg(
        F.min("doc_id").alias("class_id"), F.first("bands").alias("bands")
    )
    classes = materialize(classes, "shingle-set-classes")
    keys = _table_keys(classes)
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = materialize(keys.join(shared, "key"), "table-members")
    weights = members.groupBy("doc_id").agg(F.sum("members").alias("weight"))
    members = members.select("key", "doc_id").join(weights, "doc_id")
    bands = classes.select(F.col("class_id").alias("doc_id"), "bands").join(weights, "doc_id")
    bands = materialize(bands, "bands")
    texts = docs.join(weights.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = materialize(shingle_sets(texts, size), "shingle-sets")

    links, unsure, depth = None, None, 0
    while True:
        led = _with_leaders(members)
        pairs = led.where("leader != doc_id").select("leader", "doc_id").distinct()
        tested = materialize(_verified(pairs, sets, similarity), "tested-pairs")
        found = tested.where("linked").select(F.col("leader").alias("a"), F.col("doc_id").alias("b"))
        links = found if links is None else links.union(found)
        rest = tested.where("not linked").select("leader", "doc_id")
        if unsure is None:  # later groups are parts of these
            unmatched = rest.select("leader").distinct()
            unsure = tested.join(unmatched, "leader", "left_semi").select("doc_id").union(unmatched).distinct()
        if rest.isEmpty():
            break
        rest = rest.join(bands, "doc_id")
        members = rest.select(F.xxhash64("leader", F.col("bands")[depth % (2 * BANDS)]).alias("key"), "doc_id", "weight")
        depth += 1

    labels = connected(links)
    if depth:
        unsure = unsure.join(labels, "doc_id", "left").select("doc_id", F.coalesce("component_id", "doc_id").alias("component_id"))
        more = materialize(_links_between(materialize(unsure, "unsure-members"), sets, similarity), "more-links")
        if not more.isEmpty():
            labels = connected(links.union(more))
    named = classes.join(labels, F.col("class_id") == F.col("doc_id"), "left").select(
        "n_shingles", "set_hash", F.coalesce("component_id", "class_id").alias("component_id")
    )
    rows = known.join(named, ["n_shingles", "set_hash"], "left")
    component = F.coalesce("component_id", "doc_id")
    kept = F.coalesce(component == F.col("doc_id"), F.lit(True))
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), kept.alias("kept"))


def drop_near_copies(docs: DataFrame, similarity: int = 85, size: int = SHINGLE_WORDS) -> DataFrame:
    """Rows of ``docs`` but for the near copies of documents with a smaller id, all columns unchanged."""
    dropped = near_copies(docs, similarity, size).where("not kept").select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")

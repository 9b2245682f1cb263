"""The Merkle manifest against trees built one by one, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from flowtext.llm import jobs, merkle

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, digest string, tree int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = [row[c] for c in merkle.LEAF_COLUMNS]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The top of a tree, and the siblings of each leaf on the way, from left to right."""
    proofs, spans = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf_at in spans[i]:
                    proofs[leaf_at] += [nodes[j] for j in run if j != i]
        spans = [[x for i in run for x in spans[i]] for run in runs]
        nodes = [digest(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


def expected(rows):
    sources = {}
    for r in rows:
        sources.setdefault(r["source"], []).append(r)
    tops, found = [], []
    for name in sorted(sources, key=lambda s: (s is not None, (s or "").encode())):
        members = sorted(sources[name], key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r)))
        top, proofs = climb([leaf(r) for r in members])
        tops.append(top)
        found.append([(r, top, p) for r, p in zip(members, proofs)])
    root, upper = climb(tops)
    return sorted(
        ((r["doc_id"], leaf(r), top, root, digest(*p, *up)) for group, up in zip(found, upper) for r, top, p in group), key=str
    )


@pytest.fixture(scope="module")
def rows():
    sizes = {"hot": 200, None: 31, "é": 28, "z": 27, "": 1, "a": 4, "b": 3, "one": 1, "Z": 10, "c": 82}
    made, n = [], 0
    for source, size in sizes.items():
        for i in range(size):
            text = (None, "", "x\ny", "no break", "é\n\n")[n % 5]
            made.append({"doc_id": 7 * n % 1009, "text": text, "lang": (None, "en")[n % 2], "source": source, "n_chars": n % 3, "digest": "other", "tree": 1})
            n += 1
    return made + made[:2] + [made[5] | {"doc_id": None}]


@pytest.mark.parametrize("slice_leaves", [1, 50, 8000])
def test_proofs_match_brute_force(spark, rows, slice_leaves):
    docs = spark.createDataFrame([tuple(r.values()) for r in rows], SCHEMA).repartition(5)
    if slice_leaves == 1:
        docs = docs.where("source is null or source in ('a', 'Z', 'one')")
    kept = [r for r in rows if slice_leaves > 1 or r["source"] in (None, "a", "Z", "one")]
    proofs = merkle.dataset_proofs(docs, slice_leaves=slice_leaves)
    got = proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(merkle.proof_digests(F.col("proof")), 256)).collect()
    assert sorted(map(tuple, got), key=str) == expected(kept)


def test_changed_texts_are_found_out(spark, rows, tmp_path):
    docs = spark.createDataFrame([tuple(r.values()) for r in rows[:300]], SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.document_manifest_proofs(spark, str(tmp_path)).collect()
    by_id = {r["doc_id"]: r for r in rows[:300]}
    assert len(got) == 300 and {r["verified"] for r in got} == {True, False}
    for r in got:
        tampered = zlib.crc32(str(r["doc_id"]).encode()) % 2 == 0 and "\n" in (by_id[r["doc_id"]]["text"] or "")
        assert r["verified"] == (r["folded_root"] == r["root"]) == (not tampered)


def test_an_empty_table_has_no_proofs(spark):
    assert merkle.dataset_proofs(spark.createDataFrame([], SCHEMA)).collect() == []

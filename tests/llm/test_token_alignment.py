"""Token alignment against a plain merge of both token lists, on texts made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from flowtext.llm import token_alignment

PATHS = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def expected(texts):
    a, b = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    found = []
    for text in texts:
        want, groups = (" " + (text or "")).encode(), []
        ids_a, ids_b = a.encode(want.decode(), add_special_tokens=False).ids, b.encode(text or "")
        bytes_b = []
        for i in ids_b:
            piece = b.id_to_piece(i)
            bytes_b.append(bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode())
        if text and b"".join(bytes_b) == want:
            ends_a = np.cumsum([len(a.id_to_token(i)) for i in ids_a]).tolist()
            ends_b = np.cumsum([len(p) for p in bytes_b]).tolist()
            start = 0
            for cut in sorted(set(ends_a) & set(ends_b)):
                groups.append([[i for i, e in zip(ids, ends) if start < e <= cut] for ids, ends in ((ids_a, ends_a), (ids_b, ends_b))])
                start = cut
        found.append(groups)
    counts = Counter(p for groups in found for p in {(x, y) for g in groups for x in g[0] for y in g[1]})
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    rows = []
    for i, groups in enumerate(found):
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        name = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
        rows.append((
            i, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
            sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
            hashlib.sha256(name.encode()).hexdigest() if groups else "",
        ))
    return rows


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["the", "Unwahrscheinlichkeit", "déjà", "日本語", "x\ny", "\n", "", "a\tb", "12345", "!!!???", "<|endoftext|>", "</s>", "🎉🎉", " ", "’s"]
    made = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 40))) for _ in range(150)]
    return [None, "", " ", "  ", " lead", "trail ", "a▁b", "a\x00b", "́   x", "ab" * 3000, "日" * 500, "one"] + made + made[:20]


@pytest.mark.parametrize("table_pairs", [1 << 20, 40, 0])
def test_alignment_matches_a_plain_merge(spark, texts, table_pairs):
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, row bigint, pairs string").repartition(3)
    got = token_alignment.align_tokens(docs, *PATHS, table_pairs=table_pairs).collect()
    assert sorted(map(tuple, got)) == expected(texts)


@pytest.mark.parametrize("work", [1, 2, 7, 1000])
def test_pieces_of_a_merge_path_give_all_common_ends(work):
    rng = np.random.default_rng(work)
    for size in (0, 1, 50, 400):
        a, b = (np.unique(rng.integers(0, 600, size)) for _ in "ab")
        i, j = token_alignment.merge_path(a, b, work)
        assert (np.diff(i + j)[:-1] == work).all() and i[-1] == len(a) and j[-1] == len(b)
        assert token_alignment.common_ends(a, b, work).tolist() == sorted(set(a) & set(b))


def test_large_groups_are_linked_by_distinct_ids():
    a, b = np.array([5, 6] * 100), np.array([7] * 90 + [8])
    links, entries = token_alignment._links(a, b, np.array([200]), np.array([91]))
    assert entries.tolist() == [4] and (links >> 32).sum() == 200 * 91


def test_an_empty_table_has_no_alignment(spark):
    assert token_alignment.align_tokens(spark.createDataFrame([], "doc_id bigint, text string"), *PATHS).collect() == []

"""Corpus operators against brute force on small texts made up for these tests."""

from __future__ import annotations

import bisect
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from flowtext.llm import (
    exact_dedup,
    language_id,
    mixing,
    near_dedup,
    packing,
    passages,
    personal_data,
    repetition,
    substring_dedup,
    suffix_dedup,
    token_counts,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ODD_TEXTS = [None, "", " \n\t ", "One", "a" * 900, "É é <|endoftext|> ½ x", "one two three four", "ONE two three four"]


def documents(spark, texts, parts=3):
    rows = [(i, t, ("en", None, "de")[i % 3], ("a", "a", "b", None)[i % 4], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts, "doc_id")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    stock = ["".join(rng.choice("ab é\n") for _ in range(60)) for _ in range(6)]
    made = [
        "".join(rng.choice(stock)[rng.randint(0, 30) : rng.randint(31, 60)] + rng.choice(["", " ", "xyz " * 5]) for _ in range(rng.randint(0, 8)))
        for _ in range(50)
    ]
    return ODD_TEXTS + made + made[:5]


@pytest.mark.parametrize("key_bytes", [16 << 20, 300])
def test_repeated_strings_match_brute_force(spark, texts, key_bytes):
    length, raw = 20, [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    want = []
    for t in raw:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        want.append(bytes(b for b, g in zip(t, gone) if not g))
    got = suffix_dedup.remove_repeated_strings(documents(spark, texts), length, key_bytes).collect()
    assert [bytes(r["kept_text"]) for r in sorted(got)] == want


def test_suffix_order_and_common_prefixes():
    text = np.frombuffer(b"mississippi banana mississippi aaaaaaa", np.uint8)
    order = suffix_dedup.suffix_order(text, np.arange(len(text)), 50)
    raw = text.tobytes()
    assert [raw[i:] for i in order] == sorted(raw[i:] for i in range(len(raw)))
    common = [len(os.path.commonprefix([raw[a:], raw[b:]])) for a, b in zip(order, order[1:])]
    assert suffix_dedup.common_prefixes(text, order, 50).tolist()[:5] != [] and max(common) == 12


def test_known_passages_match_brute_force(spark, texts):
    length, split = 5, [(t or "").encode().split() for t in texts]
    first: dict[tuple[bytes, ...], int] = {}
    for d, w in enumerate(split):
        for i in range(len(w) - length + 1):
            first.setdefault(tuple(w[i : i + length]), d)
    want = []
    for d, w in enumerate(split):
        gone = {j for i in range(len(w) - length + 1) if first[tuple(w[i : i + length])] < d for j in range(i, i + length)}
        want.append(b" ".join(x for j, x in enumerate(w) if j not in gone).decode())
    got = substring_dedup.remove_known_passages(documents(spark, texts), length).collect()
    assert [r["kept_text"] for r in sorted(got)] == want


def test_runs_are_exchanged_without_unused_columns():
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": [b"one two three four five"] * 2})
    packed = list(passages._pack([batch], substring_dedup._word_symbols, 4, 2, 1, earlier=True))
    assert packed and all(p.column(c).null_count == p.num_rows for p in packed for c in ("copies", "again"))


def test_near_copies_match_brute_force(spark, texts):
    rng = random.Random(7)
    base = [[f"w{rng.randint(0, 900)}" for _ in range(rng.randint(60, 200))] for _ in range(12)]
    copies = [" ".join(w if rng.random() > share else "new" for w in rng.choice(base)) for share in (0.0, 0.005, 0.01, 0.03) for _ in range(15)]
    every = ODD_TEXTS + [" ".join(b) for b in base] + copies
    sets = []
    for t in every:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(str.maketrans(exact_dedup.UPPER, exact_dedup.LOWER)))
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    label = list(range(len(every)))
    for _ in every:
        for a, s in enumerate(sets):
            for b, t in enumerate(sets):
                if s and t and 100 * len(s & t) >= 85 * len(s | t):
                    label[a] = label[b] = min(label[a], label[b])
    got = sorted(near_dedup.near_copies(documents(spark, every)).collect())
    assert [(r["n_shingles"], r["component_id"], r["kept"]) for r in got] == [(len(s), c, c == d) for d, (s, c) in enumerate(zip(sets, label))]


def test_near_copies_within_a_template_match_brute_force(spark):
    own = [{f"o{i}_{j}" for j in range(20)} for i in range(2000)]  # any two texts are 81 % alike
    for i in range(0, 200, 2):  # but these pairs 86 %
        own[i + 1] = set(sorted(own[i])[:6]) | set(sorted(own[i + 1])[:14])
    label = list(range(len(own)))
    for b in range(len(own)):
        for a in range(b):
            common = 170 + len(own[a] & own[b])
            if 100 * common >= 85 * (380 - common):
                label[b] = min(label[b], label[a])
    template = " ".join(f"t{i}" for i in range(170))
    docs = documents(spark, [f"{template} {' '.join(sorted(o))}" for o in own])
    got = {r["doc_id"]: r["component_id"] for r in near_dedup.near_copies(docs, size=1).collect()}
    assert sum(a != d for d, a in enumerate(label)) == 100
    assert [got[d] for d in range(len(own))] == label


def test_texts_without_a_full_window_stay_whole(spark):
    for text in ("short", "", None):  # each alone in its partition and slice
        docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string").coalesce(1)
        assert [bytes(r["kept_text"]) for r in suffix_dedup.remove_repeated_strings(docs).collect()] == [(text or "").encode()]
        assert [r["kept_text"] for r in substring_dedup.remove_known_passages(docs).collect()] == [text or ""]


def test_exact_copies(spark, texts):
    same = [(t or "").translate(str.maketrans(exact_dedup.UPPER, exact_dedup.LOWER)) for t in texts]
    keep = {t: d for d, t in enumerate(same)}
    docs = documents(spark, texts)
    for blocks in (1, 1 << 20):  # one block makes nearly every row a candidate
        got = sorted(exact_dedup.copy_ledger(docs, blocks).collect())
        assert [(r["keep_id"], r["group_size"]) for r in got] == [(keep[t], same.count(t)) for t in same]
        assert sorted(r["doc_id"] for r in exact_dedup.drop_exact_copies(docs, blocks).collect()) == sorted(keep.values())


def test_exact_copies_without_ids_keep_their_text(spark):
    rows = [(None, "same"), (None, "Same"), (None, "alone"), (3, "with id"), (None, "WITH ID"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for blocks in (1, 1 << 20):
        got = [(r["doc_id"], r["text"] and r["text"].lower()) for r in exact_dedup.drop_exact_copies(docs, blocks).collect()]
        assert sorted(got, key=str) == sorted([(None, "same"), (None, "alone"), (3, "with id"), (None, None)], key=str)


def test_token_counts_and_pieces_equal_the_library(spark, texts):
    folder = os.environ["TOKENIZER_DIR"]
    path = os.path.join(folder, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = sorted(token_counts.count_tokens(documents(spark, texts), path, 50).collect())
    assert [r["n_tokens"] for r in got] == [len(library.encode(t or "", add_special_tokens=False)) for t in texts]
    path = os.path.join(folder, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    packed = packing.best_fit_pack(packing.token_pieces(documents(spark, texts), path, 64), 64).collect()
    ids: dict[int, list[int]] = {}
    for r in sorted(packed, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(ids.setdefault(r["doc_id"], []))
        ids[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    assert [ids[d] for d in range(len(texts))] == [[*library.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]


def test_packing_plan_is_gapless_and_tight():
    rng = random.Random(3)
    for capacity in (10, 64, 4096):
        histogram = {n: rng.randint(1, 40) for n in rng.sample(range(1, capacity + 1), min(capacity, 500))}
        sequences: dict[int, list[tuple[int, int]]] = {}
        placed = Counter()
        for length, first, end, width, sequence, place in packing.packing_plan(histogram, capacity):
            assert first == placed[length]
            placed[length] = end
            for i in range(end - first):
                sequences.setdefault(sequence + i % width, []).append((place + length * (i // width), length))
        assert placed == histogram
        for pieces in sequences.values():
            at = 0
            for place, length in sorted(pieces):
                assert place == at
                at += length
            assert at <= capacity
        assert len(sequences) <= 1.15 * sum(n * c for n, c in histogram.items()) / capacity + 1


def test_personal_data_patterns_and_credentials(spark):
    # The addresses, numbers and passwords are made up for this test.
    text = "Write a.b@mail.example.com_c@d.org or 10.0.0.256, 10.0.0.25, +1 (555) 010-2030; card 4111 1111 1111 1111"
    found = personal_data.pattern_spans(text)
    assert [(k, text[a:b]) for k, a, b in found] == [
        ("email", "a.b@mail.example.com"), ("email", "_c@d.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-2030"),
    ]
    secrets = [f"it says password=f0e1{i:04d}d2c3b4a596 here" for i in range(30)]
    plain = [f"See page 12345{i} and version 3.11.{i} of 2026-01-{i + 10}" for i in range(30)]
    rows = personal_data.find_personal_data(documents(spark, secrets + plain + ODD_TEXTS)).collect()
    assert {r["doc_id"] for r in rows if r["spans"]} == set(range(30))


def test_personal_numbers_with_spaces_are_found_whole(spark):
    # The numbers are made up for this test.
    numbers = ["555 123 4567", "(555) 123-4567", "030 1234 5678", "01 23 45 67 89", "DE00 1234 5678 9012 3456 78", "123 45 6789"]
    private = [f"please call {n} or write" for n in numbers] + ["my account 4821 0937 562 is open"]
    plain = [f"the years 2019 2020 2021 and rows 1{i} 20 35 4{i} 78 96 of page {i}" for i in range(20)]
    every = private + plain
    rows = sorted(personal_data.find_personal_data(documents(spark, every)).collect())
    found = [[every[r["doc_id"]][s["first"] : s["last"]] for s in r["spans"]] for r in rows]
    assert found == [[n] for n in numbers] + [["4821 0937 562"]] + [[]] * len(plain)
    beside = "see 12 123-45-6789"  # a number before it does not hide a token
    assert ("identity_number", 7, 18) in [span for span, _ in personal_data.candidates(beside, [])]


def test_repetition_figures(spark):
    prose = " ".join(f"word{i}" for i in range(80))
    every = [prose, "buy now here\n" * 30, prose + "\nsame line again\nsame line again", "# ".join(prose.split()), *ODD_TEXTS]
    got = sorted(repetition.repetition_report(documents(spark, every)).collect())
    assert [r["kept"] for r in got] == [True, False, True, False] + [False] * len(ODD_TEXTS)
    assert got[1]["n_dup_lines"] == 29 and got[1]["n_repeat_words"] == 90 and got[3]["n_symbols"] == 79
    assert sorted(r["doc_id"] for r in repetition.keep_varied_texts(documents(spark, every)).collect()) == [0, 2]


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    sounds = {"x": "ka mo ti su re no".split(), "y": "sch ein ung lich ver".split()}
    word = lambda lang: "".join(rng.choice(sounds[lang]) for _ in range(3))
    rows = [(i, " ".join(word("xy"[i % 2]) for _ in range(20)), "xy"[i % 2] if i < 80 else None) for i in range(120)] + [(120, "12 !", None), (121, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    got = sorted(language_id.identify_languages(docs, F.col("doc_id") < 80, F.col("doc_id") < 40).collect())
    assert [r["lang_pred"] for r in got] == ["xy"[i % 2] for i in range(120)] + ["und", "und"]
    assert all(0 <= r["score"] <= 1 for r in got)


def test_language_models_keep_every_letter_sequence(spark):
    letters = [chr(0x4E00 + i) for i in range(400)]
    rng = random.Random(2)
    rows = [(i, "".join(rng.choice(letters[i % 2 * 150 :][:250]) for _ in range(2000)), "xy"[i % 2]) for i in range(120)]
    docs = spark.createDataFrame(rows + [(None, None, "x"), (121, "12 !", None)], "doc_id bigint, text string, lang string")
    counted = docs.where("text is not null and lang is not null").select("text", "lang").mapInArrow(language_id._count_grams, "lang string, gram string, n bigint")
    table = language_id.sequence_table(counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    kept = table.where("length(key) = 4 and n > 0").groupBy("lang").count().collect()
    padded = [(lang, "   " + text + " ") for _, text, lang in rows]
    assert {r["lang"]: r["count"] for r in kept} == Counter(lang for lang, _ in {(lang, p[i : i + 4]) for lang, p in padded for i in range(len(p) - 3)})
    whole, joined = (
        sorted(language_id.identify_languages(docs, F.col("doc_id") < 80, F.col("doc_id") < 40, limit).collect(), key=str) for limit in (10**9, 0)
    )
    assert [r[:2] + r[3:] for r in whole] == [r[:2] + r[3:] for r in joined]
    assert [r["score"] for r in whole] == pytest.approx([r["score"] for r in joined])


def test_sources_reach_their_target_shares(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.lit("text").alias("text"), F.when(F.col("id") % 10 > 0, "large").alias("source"), F.lit(1).alias("copies")
    )
    targets = spark.createDataFrame([(None, 3.0), ("large", 1.0), ("absent", 9.0)], "source string, weight double").where("source is null or source = 'large'")
    mixed = mixing.mix_sources(docs, targets)
    assert mixed.columns == docs.columns
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts[None] == pytest.approx(4500, rel=0.07) and counts["large"] == pytest.approx(1500, rel=0.1)


def test_empty_and_odd_tables_pass_every_stage(spark, texts):
    for docs in (documents(spark, texts).where("false"), documents(spark, texts + [" ".join(f"w{i}" for i in range(99))] * 2)):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, "").cache()
        assert {"doc_id", "ids", "sequence_id", "offset"} <= set(docs.columns)
        docs.count()
    nothing = documents(spark, texts).where("false")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for result in (
        suffix_dedup.remove_repeated_strings(nothing), substring_dedup.remove_known_passages(nothing), personal_data.find_personal_data(nothing),
        exact_dedup.copy_ledger(nothing), token_counts.count_tokens(nothing, path), language_id.identify_languages(nothing, F.lit(True), F.lit(True)),
    ):
        assert result.count() == 0


@pytest.mark.parametrize("low, high", [(1200, 4096), (1300, 2100), (1, 4096), (1, 600)])
def test_packing_needs_no_more_sequences_than_best_fit(low, high):
    rng, free, count = random.Random(low), [], 0
    lengths = [rng.randint(low, high) for _ in range(20_000)]
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(free, length)
        left = free.pop(at) if at < len(free) else packing.CAPACITY
        count += left == packing.CAPACITY
        bisect.insort(free, left - length)
    plan = packing.packing_plan(dict(Counter(lengths)))
    assert max(sequence + width for _, _, _, width, sequence, _ in plan) <= count


def test_long_pieces_without_spaces_are_counted_but_not_kept(spark):
    texts = ["".join(chr(0x4E00 + (i * j) % 900) for j in range(3000)) for i in range(1, 30)] + ["x" * 64, "x" * 63, "short"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(documents(spark, texts), path).collect()}
    assert got == {i: len(tokenizer.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert max(map(len, token_counts.frequent_pieces(documents(spark, texts)))) < token_counts.PIECE_LETTERS


def test_a_long_table_of_numbers_takes_little_time():
    table = "\n".join(f"{i} {i * 7 % 1000} {i * 31 % 977} {i % 89}" for i in range(60_000))  # about 1 MB
    began = time.process_time()
    found = list(personal_data.candidates(table, personal_data.pattern_spans(table)))
    assert time.process_time() - began < 30 and len(found) > 1000


def test_own_columns_may_have_any_name(spark):
    names = ["slice", "number", "before", "rank", "row", "offset", "copy", "source"]
    docs = spark.range(30).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"), *[F.lit("own").alias(n) for n in names])
    pieces = docs.select("*", F.lit(0).alias("piece"), (F.col("doc_id") + 1).alias("length"))
    packed = packing.best_fit_pack(pieces, capacity=64).collect()
    assert len(packed) == 30 and {r["slice"] for r in packed} == {"own"} and len({(r["sequence_id"], r["offset"]) for r in packed}) == 30
    targets = mixing.tempered_targets(mixing.source_sizes(docs))
    mixed = mixing.mix_sources(docs, targets, copy_column="copy")
    assert sorted(mixed.columns) == sorted(docs.columns) and mixed.count() > 0


def test_copies_without_ids_stay_unless_a_row_with_an_id_has_their_text(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "A"), (None, "b"), (3, "b")], "doc_id bigint, text string")
    got = exact_dedup.copy_ledger(docs, blocks=1).collect()
    assert sorted((r["keep_id"] or 0, r["doc_id"] or 0, r["kept"]) for r in got) == [(0, 0, True), (0, 0, True), (3, 0, False), (3, 3, True)]

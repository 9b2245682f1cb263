"""Identify the language of texts with character language models.

For every language an interpolated Kneser-Ney model predicts each letter of a word from
the letters before it. A text gets the language under whose model its letters have the
lowest cross-entropy, a mean that does not depend on the text's length. A text whose
cross-entropy is far above what labelled texts of the chosen language show is marked as
rejected: it is probably in none of the learned languages.

Letter sequences are counted over all training texts, and all of them stay in the models,
which are a table. A small table is sent to every task as a whole. Of a larger one, each
slice of texts gets the sequences that occur in it, by a join, with the same results. Tasks
hold the probabilities of all languages side by side in arrays sorted by hash.

A NULL text or one without letters is ``und``, with score 0. Training rows without a
language are not used; without any training rows every text is ``und``.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtext.llm.windows import mix, slices, window_hashes
from flowtext.workspace import materialize

ORDER = 4
#: Rows of models that are sent to every task as a whole.
SHARED_ROWS = 1_000_000
#: Text bytes for each slice that gets its own part of larger models.
SLICE_BYTES = 8 << 20
#: Cached word scores in a Python worker: words times languages.
CACHE_CELLS = 2_500_000
#: Standard deviations above the mean cross-entropy of a language from which a text is rejected.
REJECT_AT = 5.0
PAD = " " * (ORDER - 1)


def _letters(word: bytes) -> str:
    text = word.decode().lower()
    return text if text.isalpha() else "".join(filter(str.isalpha, text))


def _count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    grams: dict[str, Counter[str]] = defaultdict(Counter)
    for batch in slices(batches, max_bytes=16 << 20):
        found: dict[str, Counter[bytes]] = defaultdict(Counter)
        for text, lang in zip(batch.column("text").cast(pa.large_binary()).to_pylist(), batch.column("lang").to_pylist()):
            found[lang].update(text.split())
        for lang, seen in found.items():
            counts = grams[lang]
            for word, n in seen.items():
                if letters := _letters(word):
                    padded = PAD + letters + " "
                    for i in range(len(letters) + 1):
                        counts[padded[i : i + ORDER]] += n
    for lang, counts in grams.items():
        rows = [pa.array([lang] * len(counts)), pa.array(list(counts)), pa.array(list(counts.values()), pa.int64())]
        yield pa.RecordBatch.from_arrays(rows, ["lang", "gram", "n"])


def _hashes(grams: list[str], size: int) -> np.ndarray:
    """Hash of each string of ``size`` characters, equal to that of the same window in a text."""
    codes = np.frombuffer("".join(grams).encode("utf-32-le"), np.uint32).astype(np.uint64)
    return window_hashes(mix(codes), size)[::size] if len(grams) else np.empty(0, np.uint64)


@dataclass
class LanguageModels:
    """Probabilities and back-off weights of all languages, for sequences of 1 to ``ORDER`` letters."""

    languages: list[str]
    keys: list[np.ndarray] = field(default_factory=list)
    probabilities: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    weights: list[np.ndarray] = field(default_factory=list)
    known: dict[bytes, int] = field(default_factory=dict)  # rows of scored words in ``sums``
    sums: np.ndarray | None = None

    @classmethod
    def build(cls, discounts: dict[str, list[float]], letters: int, rows: pa.Table) -> LanguageModels:
        """Models from rows of :func:`sequence_table`, all or those for all parts of some sequences.

        ``discounts`` has one for each language and size, ``letters`` is the number of different ones.
        """
        languages = sorted(discounts)
        column = {lang: i for i, lang in enumerate(languages)}
        keys = rows.column("key").to_pylist()
        place: dict[str, int] = {}
        at = [place.setdefault(k, len(place)) for k in keys], [column[x] for x in rows.column("lang").to_pylist()]
        n, total, types = np.zeros((3, len(place), len(languages)))
        for values, name in ((n, "n"), (total, "total"), (types, "types")):
            values[at] = rows.column(name).to_numpy()
        known, model = n.any(axis=1), cls(languages)
        sizes: list[list[str]] = [[] for _ in range(ORDER + 1)]
        for key in place:
            sizes[len(key)].append(key)
        probability = np.full((len(place), len(languages)), 1 / max(letters, 1))
        for size in range(1, ORDER + 1):
            discount = np.array([discounts[lang][size - 1] for lang in languages])
            context = np.array([place[k] for k in sizes[size - 1]], np.int64)
            weight = np.ones((len(place), len(languages)))
            weight[context] = np.where(total[context] > 0, discount * types[context] / np.maximum(total[context], 1), 1.0)
            grams = [k for k in sizes[size] if known[place[k]]]
            rows_, outer, suffix = (np.array([place[part(k)] for k in grams], np.int64) for part in (str, lambda k: k[:-1], lambda k: k[1:]))
            share = np.maximum(n[rows_] - discount, 0) / np.maximum(total[outer], 1)
            probability[rows_] = share + weight[outer] * probability[suffix]
            contexts = _hashes(sizes[size - 1], size - 1) if size > 1 else np.zeros(len(context), np.uint64)
            model._add(_hashes(grams, size), probability[rows_], contexts, weight[context])
        return model

    def _add(self, keys: np.ndarray, probabilities: np.ndarray, contexts: np.ndarray, weights: np.ndarray) -> None:
        order, outer = np.argsort(keys), np.argsort(contexts)
        self.keys.append(keys[order])
        self.probabilities.append(probabilities[order].astype(np.float32))
        self.contexts.append(contexts[outer])
        self.weights.append(weights[outer].astype(np.float32))

    def log_probabilities(self, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Log-probability under each language of the letters at the given places, after those before them."""
        result = np.zeros((len(at), len(self.languages)), np.float32)
        open_ = np.arange(len(at))
        for size in range(ORDER, 0, -1):
            place = at[open_]
            grams = window_hashes(codes, size)[place - size + 1]
            row, hit = _find(self.keys[size - 1], grams)
            result[open_[hit]] += np.log(self.probabilities[size - 1][row[hit]])
            open_, place = open_[~hit], place[~hit]
            if size == 1:
                result[open_] += np.log(1e-6)  # a letter that no language has
            elif len(open_):
                outer = window_hashes(codes, size - 1)[place - size + 1]
                row, hit = _find(self.contexts[size - 1], outer)
                result[open_[hit]] += np.log(self.weights[size - 1][row[hit]])
        return result


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value is in sorted keys, and whether it is there."""
    row = np.searchsorted(keys, wanted)
    hit = row < len(keys)
    hit[hit] = keys[row[hit]] == wanted[hit]
    return row, hit


def sequence_table(counted: DataFrame) -> DataFrame:
    """``key, lang, n, total, types`` for all letter sequences and their parts, from ``lang, gram, n``.

    ``n`` counts a full sequence, and for a shorter one the different letters before it.
    ``total`` and ``types`` are the sum and the number of the counts of sequences that continue it.
    """
    zero, parts = F.lit(0).cast("bigint"), None
    for size in range(ORDER, 0, -1):
        context = counted.groupBy("lang", F.substring("gram", 1, size - 1).alias("key")).agg(F.sum("n").alias("total"), F.count("n").alias("types"))
        rows = counted.select("lang", F.col("gram").alias("key"), "n", zero.alias("total"), zero.alias("types"))
        rows = rows.unionByName(context.select("lang", "key", zero.alias("n"), "total", "types"))
        parts = rows if parts is None else parts.unionByName(rows)
        counted = counted.groupBy("lang", F.substring("gram", 2, size - 1).alias("gram")).agg(F.count("n").alias("n"))
    return parts.groupBy("key", "lang").agg(*(F.sum(c).alias(c) for c in ("n", "total", "types")))


def _score_texts(model: LanguageModels, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Mean log-probability of each text's letters under each language, and the number of letters."""
    known, width = model.known, len(model.languages) + 1
    split = [(t or b"").split() for t in texts.cast(pa.large_binary()).to_pylist()]
    if model.sums is None or len(known) * width > CACHE_CELLS:
        known.clear()
        model.sums = np.zeros((0, width))
    missing = list({w for text in split for w in text if w not in known})
    letters = [_letters(w) for w in missing]
    sizes = np.array([len(x) + 1 if x else 0 for x in letters], np.int64)
    codes = mix(np.frombuffer((PAD + PAD.join(letters) + PAD).encode("utf-32-le"), np.uint32).astype(np.uint64))
    begin = ORDER - 1 + np.cumsum([0, *(len(x) + ORDER - 1 for x in letters)])[:-1].astype(np.int64)
    at = np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    sums = np.zeros((len(missing), width))
    running = np.concatenate([np.zeros((1, len(model.languages))), np.cumsum(model.log_probabilities(codes, at), axis=0, dtype=np.float64)])
    ends = np.cumsum(sizes)
    sums[:, :-1] = running[ends] - running[ends - sizes]
    sums[:, -1] = sizes
    known.update(zip(missing, range(len(known), len(known) + len(missing))))
    model.sums = np.concatenate([model.sums, sums])
    counts = np.array([len(text) for text in split])
    rows = np.fromiter((known[w] for text in split for w in text), np.int64, counts.sum())
    running = np.concatenate([np.zeros((1, width)), np.cumsum(model.sums[rows], axis=0)])
    ends = np.cumsum(counts)
    totals = running[ends] - running[ends - counts]
    return totals[:, :-1] / np.maximum(totals[:, -1:], 1), totals[:, -1]


SCORE_SCHEMA = "doc_id bigint, lang string, calibrates boolean, lang_pred string, cross_entropy double, score double"


def _score(models: LanguageModels, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        means, letters = _score_texts(models, batch.column("text"))
        best = means.argmax(axis=1)
        top = means[np.arange(len(best)), best]
        certain = 1 / np.exp(np.minimum(letters, 50)[:, None] * (means - top[:, None])).sum(axis=1)
        named = pa.array([models.languages[i] if n >= 1 else "und" for i, n in zip(best, letters)], pa.string())
        columns = [*map(batch.column, ("doc_id", "lang", "calibrates")), named, pa.array(-top), pa.array(np.where(letters >= 1, certain, 0.0))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang", "calibrates", "lang_pred", "cross_entropy", "score"])


def _parts_of(table: pa.Table) -> pa.Table:
    """All parts of the letter sequences in a slice of texts."""
    words = {w for text in table.column("text").cast(pa.large_binary()).to_pylist() for w in (text or b"").split()}
    padded = [PAD + letters + " " for letters in map(_letters, words) if letters]
    grams = {p[i : i + ORDER] for p in padded for i in range(len(p) - ORDER + 1)}
    parts = sorted({g[a:b] for g in grams for a in range(ORDER) for b in range(a + 1, ORDER + 1)} | {""})
    return pa.table({"slice": pa.array([table.column("slice")[0].as_py()] * len(parts), pa.int64()), "key": pa.array(parts, pa.string())})


def _scores(docs: DataFrame, table: DataFrame, discounts: dict[str, list[float]], letters: int, shared_rows: int) -> DataFrame:
    """Language and cross-entropy of every text (see :data:`SCORE_SCHEMA`)."""
    if table.count() <= shared_rows:
        shared = docs.sparkSession.sparkContext.broadcast(LanguageModels.build(discounts, letters, table.toArrow()))
        return docs.mapInArrow(lambda batches: _score(shared.value, batches), SCORE_SCHEMA)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = docs.withColumn("slice", F.pmod(F.xxhash64("doc_id", "text"), F.lit(int(total // SLICE_BYTES) + 1)))
    wanted = dealt.select("slice", "text").groupBy("slice").applyInArrow(_parts_of, "slice bigint, key string")
    found = wanted.join(table, "key")

    def score(texts: pa.Table, rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches(_score(LanguageModels.build(discounts, letters, rows), texts.combine_chunks().to_batches()))

    return dealt.groupBy("slice").cogroup(found.groupBy("slice")).applyInArrow(score, SCORE_SCHEMA)


def identify_languages(docs: DataFrame, training: Column, calibration: Column, shared_rows: int = SHARED_ROWS) -> DataFrame:
    """``doc_id, lang_pred, score, rejected``: the language of every text.

    ``training`` and ``calibration`` select the rows whose ``lang`` may be learned from and
    those (among them) that show the usual cross-entropy of each language.
    """
    rows = docs.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.col("lang").cast("string"),
        training.alias("trains"), calibration.alias("calibrates"),
    )
    labelled = rows.where("trains and lang is not null and text is not null")
    counted = labelled.select("text", "lang").mapInArrow(_count_grams, "lang string, gram string, n bigint")
    totals = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = materialize(sequence_table(materialize(totals, "letter-sequences")), "language-models")
    seen = table.where("n > 0").groupBy("lang", F.length("key").alias("size"))
    seen = seen.agg(F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).collect()
    if not seen:
        unknown = [F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("rejected")]
        return rows.select("doc_id", *unknown)
    discounts = {r["lang"]: [0.5] * ORDER for r in seen}
    for r in seen:
        if r["once"] and r["twice"]:
            discounts[r["lang"]][r["size"] - 1] = r["once"] / (r["once"] + 2 * r["twice"])
    letters = table.where((F.length("key") == 1) & (F.col("n") > 0)).select("key").distinct().count()
    calibrates = F.coalesce(F.expr("trains and calibrates and lang is not null and text is not null"), F.lit(False))
    texts = rows.select("doc_id", "text", "lang", calibrates.alias("calibrates"))
    scored = materialize(_scores(texts, table, discounts, letters, shared_rows), "language-scores")
    usual = scored.where("calibrates and lang_pred = lang")
    spread = F.coalesce(F.stddev("cross_entropy"), F.lit(0.0))
    limits = usual.groupBy("lang").agg((F.avg("cross_entropy") + REJECT_AT * spread).alias("limit")).collect()
    limit = F.create_map(*[F.lit(x) for r in limits for x in (r["lang"], r["limit"])]) if limits else None
    far = F.col("cross_entropy") > F.try_element_at(limit, "lang_pred") if limits else F.lit(False)
    return scored.select("doc_id", "lang_pred", "score", F.coalesce(far, F.lit(False)).alias("rejected"))

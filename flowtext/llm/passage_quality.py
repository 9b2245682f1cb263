"""Score the quality of texts with a classifier that weighs their passages by attention.

Labels belong to whole documents, although a few passages may decide them. So a text is a
bag of passages. Each passage is described by the shapes of its characters, by how long its
words are and by how often they repeat, and encoded by one layer of units. A gated attention
unit, learned from the documents' labels alone, says how much each passage counts, and the
weighted mean of the encoded passages is scored.

The model has a few thousand weights. It is fitted on a sample of labelled documents with a
stated bound, and sent to all tasks, which score whole texts.

A text that is NULL, empty or without words is one passage and gets a score like any other.
Labels that are NULL are not used, nor those of documents that are missing; if a document
has several, the smallest one counts. Without any labels every score is 0.5. Repeated rows
are scored each for itself; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtext.llm.windows import mix, slices, text_buffer, words

PASSAGE_WORDS = 64
#: Labelled documents that the model is fitted on, and the most passages that one of these may have.
SAMPLE_DOCS = 12_000
SAMPLE_PASSAGES = 400
UNITS, GATES = 24, 12
EPOCHS, BATCH, RATE, DECAY = 30, 128, 0.01, 1e-4


def _shapes() -> np.ndarray:
    """A class for each byte: small letter, capital, digit, other control, part of a longer character, or itself."""
    byte = np.arange(256)
    shape = np.where(byte < 128, byte, 4)
    for first, last, name in ((0, 31, 3), (97, 122, 0), (65, 90, 1), (48, 57, 2)):
        shape[first : last + 1] = name
    shape[[9, 10]] = 5, 6
    return np.unique(shape, return_inverse=True)[1]


_SHAPES = _shapes()
_KINDS = int(_SHAPES.max()) + 1
_PAIR_SLOTS = 64
_PAIRS = (mix(np.arange(1, _KINDS**2 + 1, dtype=np.uint64)) % np.uint64(_PAIR_SLOTS)).astype(np.int64)
FEATURES = _KINDS + _PAIR_SLOTS + 5


def _new_in(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash is the first of its value with the same owner; owners are in order."""
    order = np.lexsort((hashes, owner))
    first = np.ones(len(order), bool)
    first[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    found = np.empty(len(order), bool)
    found[order] = first
    return found


def passage_features(texts: pa.Array, size: int = PASSAGE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and the first passage of each text."""
    data, offsets = text_buffer(texts)
    found = words(data, offsets, lower=True)
    counts = np.diff(found.first)
    passages = np.maximum(-(-counts // size), 1)
    first = np.append(0, np.cumsum(passages))
    text = found.text_of()
    inside = np.arange(len(text)) - found.first[text]
    of_word = first[text] + inside // size
    start = np.zeros(first[-1], np.int64)
    start[of_word[inside % size == 0]] = found.start[inside % size == 0]
    start[first[:-1]] = offsets[:-1]
    length = np.diff(np.append(start, len(data)))
    of_byte = np.repeat(np.arange(len(start)), length)

    def share(place: np.ndarray, kinds: np.ndarray, width: int, total: np.ndarray) -> np.ndarray:
        return np.bincount(place * width + kinds, minlength=len(start) * width).reshape(-1, width) / np.maximum(total, 1)[:, None]

    shapes = _SHAPES[data]
    inner = of_byte[1:] == of_byte[:-1]
    pairs = _PAIRS[shapes[:-1] * _KINDS + shapes[1:]][inner]
    in_passage = np.bincount(of_word, minlength=len(start))
    per_word = lambda values: np.bincount(of_word, values, len(start)) / np.maximum(in_passage, 1)
    same = np.append(False, (found.hashes[1:] == found.hashes[:-1]) & (of_word[1:] == of_word[:-1]))[: len(text)]
    others = [
        per_word(_new_in(of_word, found.hashes)), per_word(same), per_word(_new_in(text, found.hashes)),
        np.minimum(per_word(found.end - found.start), 50) / 10, np.log1p(in_passage) / 4,
    ]
    features = [share(of_byte, shapes, _KINDS, length), share(of_byte[1:][inner], pairs, _PAIR_SLOTS, length), np.stack(others, axis=1)]
    return np.sqrt(np.concatenate(features, axis=1)).astype(np.float32), first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Encodes passages, weighs them by gated attention and scores their weighted mean."""

    def __init__(self, centre: np.ndarray, scale: np.ndarray, seed: int = 17):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.centre, self.scale = centre, scale
        self.weights = {
            "encode": draw(len(centre), UNITS), "shift": np.zeros(UNITS, np.float32), "signal": draw(UNITS, GATES),
            "gate": draw(UNITS, GATES), "attend": draw(GATES), "score": draw(UNITS), "bias": np.zeros(1, np.float32),
        }

    def _forward(self, x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        w, bag = self.weights, np.repeat(np.arange(len(first) - 1), np.diff(first))
        encoded = np.tanh(x @ w["encode"] + w["shift"])
        signal, gate = np.tanh(encoded @ w["signal"]), _sigmoid(encoded @ w["gate"])
        raw = (signal * gate) @ w["attend"]
        raw = np.exp(raw - np.maximum.reduceat(raw, first[:-1])[bag])
        attention = raw / np.add.reduceat(raw, first[:-1])[bag]
        mean = np.add.reduceat(encoded * attention[:, None], first[:-1], axis=0)
        return bag, encoded, signal, gate, attention, mean, _sigmoid(mean @ w["score"] + w["bias"])

    def scores(self, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score of each text, and the attention that each passage gets."""
        *_, attention, _, score = self._forward((features - self.centre) / self.scale, first)
        return score, attention

    def _gradients(self, x: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        bag, encoded, signal, gate, attention, mean, score = self._forward(x, first)
        error = (score - labels) / len(labels)
        back = error[bag, None] * w["score"]
        gain = (encoded * back).sum(axis=1)
        raw = attention * (gain - np.add.reduceat(attention * gain, first[:-1])[bag])
        both = raw[:, None] * w["attend"]
        to_signal, to_gate = both * gate * (1 - signal**2), both * signal * gate * (1 - gate)
        to_encoded = attention[:, None] * back + to_signal @ w["signal"].T + to_gate @ w["gate"].T
        to_encoded *= 1 - encoded**2
        return {
            "encode": x.T @ to_encoded, "shift": to_encoded.sum(axis=0), "signal": encoded.T @ to_signal, "gate": encoded.T @ to_gate,
            "attend": (signal * gate).T @ raw, "score": mean.T @ error, "bias": error.sum(keepdims=True),
        }

    @classmethod
    def fit(cls, features: np.ndarray, first: np.ndarray, labels: np.ndarray, seed: int = 17) -> AttentionModel:
        """Fit all weights to the documents' labels by stochastic gradient descent with adapted steps."""
        model = cls(features.mean(axis=0), features.std(axis=0) + 0.02, seed)
        features = (features - model.centre) / model.scale
        rng, step = np.random.default_rng(seed), 0
        slope, spread = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in "mv")
        for epoch in range(EPOCHS):
            rate = RATE * (1 - epoch / EPOCHS)
            order = rng.permutation(len(labels))
            for at in range(0, len(order), BATCH):
                chosen, step = order[at : at + BATCH], step + 1
                sizes = first[chosen + 1] - first[chosen]
                starts = np.append(0, np.cumsum(sizes))
                rows = np.arange(starts[-1]) + np.repeat(first[chosen] - starts[:-1], sizes)
                for k, g in model._gradients(features[rows], starts, labels[chosen]).items():
                    slope[k] += 0.1 * (g - slope[k])
                    spread[k] += 0.001 * (g * g - spread[k])
                    move = slope[k] / (1 - 0.9**step) / (np.sqrt(spread[k] / (1 - 0.999**step)) + 1e-8)
                    model.weights[k] -= (rate * (move + DECAY * model.weights[k])).astype(np.float32)
        return model


def _labelled_features(docs: DataFrame, labels: DataFrame, sample_docs: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of at most ``sample_docs`` labelled documents, the first passage of each, and the labels."""
    known = labels.where("label is not null and doc_id is not null").groupBy(F.col("doc_id").cast("bigint").alias("labelled_id"))
    known = known.agg(F.min("label").cast("double").alias("label"))
    chosen = known.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(sample_docs)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("labelled_id"), F.col("text").cast("string"))
    rows = rows.join(F.broadcast(chosen), "labelled_id").select("labelled_id", "text", "label")

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            features, first = passage_features(batch.column("text"))
            kept = [i for i in range(batch.num_rows) if first[i + 1] - first[i] <= SAMPLE_PASSAGES]
            values = pa.array([features[first[i] : first[i + 1]].tobytes() for i in kept], pa.binary())
            columns = [batch.column(c).take(pa.array(kept, pa.int64())) for c in ("labelled_id", "label")]
            yield pa.RecordBatch.from_arrays([*columns, values], ["doc_id", "label", "features"])

    found = rows.mapInArrow(describe, "doc_id bigint, label double, features binary").limit(sample_docs).toArrow()
    found = found.sort_by([("doc_id", "ascending"), ("features", "ascending")]) if found.num_rows else found
    bags = [np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b in found.column("features").to_pylist()]
    first = np.append(0, np.cumsum([len(b) for b in bags], dtype=np.int64))
    return np.concatenate([np.empty((0, FEATURES), np.float32), *bags]), first, found.column("label").to_numpy()


def score_quality(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """``doc_id, score, n_passages, top_passage`` for every row of ``docs``.

    ``labels`` has ``doc_id, label`` with 1 for good and 0 for poor texts. ``top_passage``
    is the number, from 0, of the passage that counted most.
    """
    features, first, known = _labelled_features(docs, labels, sample_docs)
    model = AttentionModel.fit(features, first, known) if len(known) else None
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            features, first = passage_features(batch.column("text"))
            scores, attention = np.full(batch.num_rows, 0.5), np.zeros(len(features))
            if shared.value is not None:
                scores, attention = shared.value.scores(features, first)
            top = [int(attention[a:b].argmax()) for a, b in zip(first, first[1:])]
            columns = [pa.array(scores.astype(np.float64)), pa.array(np.diff(first)), pa.array(top, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "score", "n_passages", "top_passage"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(score, "doc_id bigint, score double, n_passages bigint, top_passage bigint")

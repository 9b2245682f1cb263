"""Find personal data and credentials in texts.

E-mail addresses, IP addresses, payment cards and international phone numbers follow
fixed patterns and are always reported. Other private strings (credentials, national
phone, identity and account numbers) have no sure pattern. For them, several weak labelers
look at every token with a digit and at numbers written in groups with spaces: regular expressions for its shape, a gazetteer of known
prefixes and of neighbours that make a number harmless, and the words before it. Each
votes yes or no or abstains. Expectation-maximisation estimates from the agreement of the
votes over the whole corpus how reliable each labeler is, and its posteriors train the
final classifier of spans, a naive Bayes model over votes and shape.

Only counts of the (few) possible combinations of votes and shape leave the tasks, so
training sees all documents and stays small on the driver. NULL and empty texts have no
spans; repeated rows get equal results.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtext.llm.windows import slices

LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[str, int, int]
BASE_KINDS = ("email", "ip", "card", "phone")

#: A token with a digit: one of the places where further private data is looked for.
TOKEN = re.compile(r"(?<!\S)[^\s0-9]*+[0-9]\S*+")
QUOTES = "\"'`()[]{}<>,;:.!?"
SHAPES = {
    "national_phone": re.compile(r"\(?[0-9]{3}\)?[.-]?[0-9]{3}[.-][0-9]{4}"),
    "identity_number": re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
    "credential": re.compile(r"(?=[^0-9]*[0-9])(?=[^A-Za-z]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}"),
}
#: The other places: numbers in groups with spaces, where an earlier pattern goes before a later one.
#: Groups without a shape of their own may be an account number but are mostly figures.
SPACED = tuple(
    (kind, re.compile(r"(?<![\w.,+/-])(?:" + shape + r")(?![\w/-]|[.,][0-9])"))
    for kind, shape in (
        ("account_number", r"[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?"),
        ("national_phone", r"(?:\([0-9]{3}\)|[0-9]{3})[ .-][0-9]{3}[ .-][0-9]{4}"),
        ("national_phone", r"(?=(?:[^0-9]?[0-9]){9,12})(?:\(0[1-9][0-9]{0,4}\)|0[1-9][0-9]{0,4})(?:[ .-][0-9]{2,8}){1,4}+"),
        ("identity_number", r"[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}"),
        (None, r"[0-9]{1,7}(?: [0-9]{1,7})++"),
    )
)
#: What every number in groups with spaces contains.
GROUP_BREAK = re.compile(r"[0-9]\)? [A-Z0-9]")
HARMLESS = re.compile(r"[A-Za-z]*[0-9]{1,4}(?:[.,:/][0-9]{1,4})*[A-Za-z%]{0,3}|https?:.*|www\..*")
#: Prefixes that issuers give to their access keys.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "glpat-", "sk-", "sk_live_", "xoxb-", "xoxp-", "eyJ")
#: Words before a number that make it a reference, not a private value.
REFERENCE_WORDS = frozenset("version license figure table page chapter section rfc iso isbn doi commit sha checksum hash id".split())
ANNOUNCING_WORDS = frozenset(
    "password passwd pwd pass token secret key apikey api_key access_key credential credentials login auth bearer "
    "phone tel telephone mobile call fax ssn social passport account iban".split()
)
LABELERS = 4
YES, NO, ABSTAIN = 1, 2, 0
#: Rates of abstention, yes and no that a useful labeler should have: among private, among harmless tokens.
EXPECTED_RATES = ((0.45, 0.50, 0.05), (0.50, 0.05, 0.45))


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_CHARS))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield "email", start, free
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """Spans ``(kind, start, end)`` that follow fixed patterns, by kind and place."""
    found = list(_emails(text))
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = NOT_DIGIT.sub("", m[0])
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", m.start(), m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
                found.append(("phone", m.start(), m.end()))
    return found


def _spaced_numbers(text: str, taken: list[Span]) -> list[tuple[str | None, int, int]]:
    """Numbers in groups with spaces outside the ``taken`` spans, with the kind that their shape shows."""
    if not GROUP_BREAK.search(text):
        return []
    busy, found = [(start, end) for _, start, end in taken], []
    for kind, pattern in SPACED:
        busy.sort()
        starts, reached = [a for a, _ in busy], [0, *accumulate((b for _, b in busy), max)]
        for m in pattern.finditer(text):  # matches of one pattern never overlap
            start, end = m.span()
            if end - start >= 8 and " " in m[0] and reached[bisect_left(starts, end)] <= start:
                found.append((kind, start, end))
                busy.append((start, end))
    return found


def _features(text: str, at: int, value: str, name: str, kind: str | None, harmless: bool) -> tuple[int, ...]:
    """One vote for each labeler, then classes of length and digit share; ``at`` is where the value's token begins."""
    before = {w.strip(QUOTES).lower() for w in text[max(at - 40, 0) : at].split()[-2:]}
    before.add(name.strip(QUOTES).lower())
    digits = sum(map(value.count, "0123456789"))
    return (
        YES if kind else NO if harmless else ABSTAIN,
        YES if value.startswith(KEY_PREFIXES) else NO if before & REFERENCE_WORDS else ABSTAIN,
        YES if before & ANNOUNCING_WORDS else ABSTAIN,
        YES if len(set(value)) >= 8 and 4 <= digits < len(value) else NO if len(set(value)) < 6 else ABSTAIN,
        min(len(value) // 8, 5),
        4 * digits // len(value),
    )


def candidates(text: str, taken: list[Span]) -> Iterator[tuple[Span, tuple[int, ...]]]:
    """Places outside the ``taken`` spans that may be private, with their votes and shape (see :func:`_features`)."""
    spaced = _spaced_numbers(text, taken)
    for kind, start, end in spaced:
        yield (kind or "account_number", start, end), _features(text, start, text[start:end], "", kind, kind is None)
    busy = sorted((start, end) for _, start, end in [*taken, *spaced])
    at = 0
    for m in TOKEN.finditer(text):
        if m.end() - m.start() < 8:
            continue
        token = m[0]
        name, _, value = token.rpartition("=") if "=" in token.rstrip("=") else ("", "", token)
        start = m.end() - len(value.lstrip(QUOTES))
        value = value.strip(QUOTES)
        end = start + len(value)
        while at < len(busy) and busy[at][1] <= start:
            at += 1
        if len(value) < 8 or at < len(busy) and busy[at][0] < end:
            continue
        kind = next((k for k, shape in SHAPES.items() if shape.fullmatch(value)), None)
        harmless = HARMLESS.fullmatch(value) is not None
        yield (kind or "credential", start, end), _features(text, m.start(), value, name, kind, harmless)


def label_posteriors(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that each combination of votes marks private data, by expectation-maximisation.

    It starts from the majority of the votes. A labeler's rates are those of its abstention, yes
    and no among private and among harmless tokens, together with as many votes at the rates of
    :data:`EXPECTED_RATES`: where one kind of token is rare, the classes keep their meaning.
    """
    yes, no = (votes == YES).sum(axis=1), (votes == NO).sum(axis=1)
    private = (yes + 0.5) / (yes + no + 1.0 + (yes < 2))
    for _ in range(rounds):
        likely = []
        for share, expected in zip((private, 1 - private), EXPECTED_RATES):
            weight = share * counts
            found = np.stack([[(weight * (votes[:, j] == v)).sum() for v in range(3)] for j in range(votes.shape[1])])
            rates = (found + counts.sum() * np.array(expected)) / (weight.sum() + counts.sum())
            size = weight.sum() + counts.sum() / 2
            likely.append(np.log(size) + sum(np.log(rates[j, votes[:, j]]) for j in range(votes.shape[1])))
        new = 1 / (1 + np.exp(np.clip(likely[1] - likely[0], -500, 500)))
        if np.abs(new - private).max() < 1e-6:
            break
        private = new
    return private


def train_span_classifier(seen: dict[tuple[int, ...], int]) -> Callable[[tuple[int, ...]], bool]:
    """A naive Bayes classifier of feature combinations, trained on the labelers' posteriors."""
    if not seen:
        return lambda features: False
    features, counts = np.array(list(seen)), np.array(list(seen.values()), float)
    private = label_posteriors(features[:, :LABELERS], counts)
    weights: list[dict[int, float]] = []
    totals = [(private * counts).sum() + 1, ((1 - private) * counts).sum() + 1]
    for column in features.T:
        values = {int(v): column == v for v in np.unique(column)}
        weights.append({
            v: math.log(((private * counts)[at].sum() + 1) / totals[0]) - math.log((((1 - private) * counts)[at].sum() + 1) / totals[1])
            for v, at in values.items()
        })
    prior = math.log(totals[0] / totals[1])

    def is_private(features: tuple[int, ...]) -> bool:
        supported = YES in features[:LABELERS]  # no verdict against the silence of all labelers
        return supported and prior + sum(w.get(v, 0.0) for w, v in zip(weights, features)) > 0

    return is_private


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter[tuple[int, ...]] = Counter()
    for batch in batches:
        for text in batch.column("text").to_pylist():
            if text:
                seen.update(f for _, f in candidates(text, pattern_spans(text)))
    yield pa.RecordBatch.from_arrays(
        [pa.array([list(f) for f in seen], pa.list_(pa.int32())), pa.array(list(seen.values()), pa.int64())], ["features", "rows"]
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, spans``: an array of ``(kind, first, last)`` for every document, in code points, ``last`` exclusive.

    Spans of the fixed patterns come first, by kind (e-mail, IP, card, phone) and place; the
    classifier's follow.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    counted = texts.select("text").mapInArrow(_count_features, "features array<int>, rows bigint")
    totals = counted.groupBy("features").agg(F.sum("rows").alias("rows")).collect()
    seen = {tuple(r["features"]): r["rows"] for r in totals}
    is_private = train_span_classifier(seen)
    private = {f for f in seen if is_private(f)}

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("first", pa.int64()), ("last", pa.int64())]))
        for batch in slices(batches):
            found = []
            for text in batch.column("text").to_pylist():
                spans = pattern_spans(text) if text else []
                more = [span for span, features in candidates(text, spans) if features in private] if text else []
                found.append([dict(zip(("kind", "first", "last"), s)) for s in spans + sorted(more)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "spans"])

    return texts.mapInArrow(find, "doc_id bigint, spans array<struct<kind: string, first: bigint, last: bigint>>")

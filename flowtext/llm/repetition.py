"""Quality rules that reject texts made of repetition.

The share of a text's characters that lie inside repeated word n-grams, or in repeated
lines, tells boilerplate and machine-made filler from prose. The limit is the
same for all lengths: a fifth, so that one sentence said twice does not condemn a short
text. Texts in which symbols stand in for words are rejected as well. Rolling hashes of all n-gram lengths
are computed for a slice of documents at once; only windows that repeat at one length
are looked at for the next.

An n-gram or line counts from its second occurrence in the same text. NULL texts count
as empty. A text without words has zero counts and fails for its length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtext.llm.windows import Pieces, lines, mix, slices, text_buffer, window_hashes, words

NGRAM_LENGTHS = (5, 6, 7, 8, 9, 10)
#: Largest share of characters inside repeated n-grams of one length, or inside repeated lines.
MAX_REPEATED_SHARE = 0.20
#: Most symbols for each word.
MAX_SYMBOLS = 0.1
MIN_WORDS = 50
#: Largest percentage of words inside repeated three-word windows.
MAX_REPEATED_WORDS = 50
SYMBOLS = b"#*$%&|<>"

REPORT_SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "line_share double, base_failed boolean, kept boolean, ngram_shares array<double>"
)


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose key occurs more than once, and which of them come after the first."""
    order = np.argsort(keys)
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    member = np.zeros(len(keys), bool)
    member[order[1:][same]] = member[order[:-1][same]] = True
    found = np.flatnonzero(member)
    later = np.ones(len(found), bool)
    later[np.unique(keys[found], return_index=True)[1]] = False
    return found, later


def _covered(starts: np.ndarray, n: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a window of ``n`` words that begins at one of ``starts``."""
    edges = np.zeros(total + 1, np.int64)
    edges[starts] += 1
    edges[starts + n] -= 1
    return np.cumsum(edges[:-1]) > 0


def _running(values: np.ndarray) -> np.ndarray:
    """How many of the values before each place are true."""
    counts = np.zeros(len(values) + 1, np.int32)
    np.cumsum(values, out=counts[1:])
    return counts


def _sums(values: np.ndarray, pieces: Pieces) -> np.ndarray:
    """Sum of one value for each piece, by text."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[pieces.first])


def measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Counts and shares of repetition for every text of a buffer."""
    found = words(data, offsets)
    text = found.text_of()
    salt = mix(np.arange(1, len(offsets) + 1, dtype=np.uint64))
    points = _running((data & 0xC0) != 0x80)  # code points before each byte
    chars = points[found.end] - points[found.start]
    n_words, word_chars = np.diff(found.first), _sums(chars, found)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    symbols = _running(is_symbol[data])

    total = len(found.hashes)
    hashes = window_hashes(found.hashes, 3)
    starts = np.flatnonzero(found.windows_inside(3))
    where, _ = _repeats(mix(hashes[starts]) ^ salt[text[starts]])
    alive = np.zeros(total + 1, bool)
    alive[starts[where]] = True
    repeated_words = _sums(_covered(starts[where], 3, total), found)
    shares, length = [], 3
    for n in NGRAM_LENGTHS:
        starts = np.flatnonzero(alive)
        for step in range(1, n - length + 1):  # every shorter window inside must repeat as well
            starts = starts[alive[np.minimum(starts + step, total)]]
        starts = starts[starts + n <= found.first[1:][text[starts]]]
        where, later = _repeats(mix(window_hashes(found.hashes, n)[starts]) ^ salt[text[starts]])
        alive = np.zeros(total + 1, bool)
        alive[starts[where]] = True
        shares.append(_sums(chars * _covered(starts[where[later]], n, total), found) / np.maximum(word_chars, 1))
        length = n

    rows = lines(data, offsets)
    filled = np.flatnonzero(np.searchsorted(found.start, rows.end) > np.searchsorted(found.start, rows.start))
    where, later = _repeats(mix(rows.hashes[filled]) ^ salt[rows.text_of()[filled]])
    again = np.zeros(len(rows.start), bool)
    again[filled[where[later]]] = True
    before = np.concatenate([[0], np.cumsum(chars)])
    line_chars = before[np.searchsorted(found.start, rows.end)] - before[np.searchsorted(found.start, rows.start)]
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": symbols[offsets[1:]] - symbols[offsets[:-1]],
        "n_dup_lines": _sums(again, rows),
        "n_repeat_words": repeated_words,
        "line_share": _sums(line_chars * again, rows) / np.maximum(word_chars, 1),
        "ngram_shares": np.stack(shares, axis=1),
    }


def judge(column: pa.Array) -> dict[str, np.ndarray]:
    """Figures of every text of a column, with ``base_failed`` and ``kept``."""
    m = measure(*text_buffer(column))
    m["base_failed"] = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_WORDS * m["n_words"])
    repetitive = np.maximum(m["ngram_shares"].max(axis=1), m["line_share"]) > MAX_REPEATED_SHARE
    m["kept"] = ~(m["base_failed"] | repetitive | (m["n_symbols"] > MAX_SYMBOLS * m["n_words"]))
    return m


def _report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        m = judge(batch.column("text"))
        shares = pa.array(list(m.pop("ngram_shares")), pa.list_(pa.float64()))
        columns = {k: v.astype(np.int64) if k.startswith("n_") or k == "word_chars" else v for k, v in m.items()}
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **columns, "ngram_shares": shares})


def repetition_report(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition figures of every document, and whether it is kept.

    ``ngram_shares`` follows the lengths of :data:`NGRAM_LENGTHS`.
    """
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(_report, REPORT_SCHEMA)


def keep_varied_texts(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` that pass the rules, all columns unchanged."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(judge(batch.column("text"))["kept"]))

    return docs.mapInArrow(keep, docs.schema)

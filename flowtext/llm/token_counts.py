"""Count the tokens of every text without moving words between machines.

Texts are cut at single spaces, where a byte-level tokenizer never joins what stands
on either side; the token count of a text is the sum over its pieces. Lengths come from
two tiers: a table of the corpus's frequent pieces, broadcast to all tasks, and a cache
in every Python worker that encodes each missing piece once. The frequent pieces are
found with mergeable frequent-item sketches, so only sketches are shuffled.

The table and the caches hold a fixed number of short pieces and only save time: every length is what
the tokenizer library itself returns for the piece. NULL and empty texts have no
tokens. Repeated rows are counted row by row.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowtext.llm.windows import slices

TABLE_SIZE = 8_192
CACHE_SIZE = 200_000
#: Longer pieces (texts in scripts without spaces, minified code) are encoded each time they occur.
PIECE_LETTERS = 64
SKETCH_GROUPS = 64
#: White space of two or more characters, with the word after it, is encoded in one piece.
_GAP = re.compile(r"(\s{2,}\S*)")

_caches: dict[str, dict[str, int]] = {}


def frequent_pieces(docs: DataFrame, size: int = TABLE_SIZE) -> list[str]:
    """About ``size`` of the most frequent pieces between single spaces, over all documents."""
    pieces = docs.select(
        F.pmod(F.spark_partition_id(), F.lit(SKETCH_GROUPS)).alias("part"), F.explode(F.split("text", " ")).alias("piece")
    )
    pieces = pieces.where(F.length("piece") < PIECE_LETTERS)
    parts = pieces.groupBy("part").agg(F.expr(f"approx_top_k_accumulate(piece, {4 * size})").alias("sketch"))
    merged = parts.groupBy(F.pmod("part", F.lit(1))).agg(F.expr(f"approx_top_k_combine(sketch, {4 * size})").alias("sketch"))
    rows = merged.select(F.expr(f"inline(approx_top_k_estimate(sketch, {size}))")).collect()
    return [r["item"] for r in rows if r["item"] is not None]


@lru_cache(maxsize=1)
def _worker_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of this Python worker, kept from task to task."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _lengths(tokenizer: Tokenizer, pieces: list[str]) -> list[int]:
    steps = range(0, len(pieces), 2000)  # the library's results take far more memory than their lengths
    return [len(e) for i in steps for e in tokenizer.encode_batch_fast(pieces[i : i + 2000], add_special_tokens=False)]


def _pieces(text: str) -> list[str]:
    """The text cut before each single space; joined together they give the text."""
    found: list[str] = []
    for i, part in enumerate(_GAP.split(text)):
        if i % 2:
            found.append(part)
        elif part:
            first, *rest = part.split(" ")
            found.append(first)
            found += [" " + p for p in rest]
    return found


def count_tokens(docs: DataFrame, tokenizer_path: str, table_size: int = TABLE_SIZE) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every text, without added special tokens.

    Special strings inside a text count as the tokenizer's defaults have it.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = [" " + p for p in frequent_pieces(docs, table_size)]
    table = dict(zip(pieces, _lengths(tokenizer, pieces)))
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer.to_str(), table))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, frequent = shared.value
        local = _worker_tokenizer(definition)
        known = _caches.setdefault(definition, dict(frequent))
        for batch in slices(batches):
            texts = [_pieces(t or "") for t in batch.column("text").to_pylist()]
            missing = list({p for text in texts for p in text if p not in known})
            if len(known) + len(missing) > CACHE_SIZE:
                known.clear()
                known.update(frequent)
                missing = list({p for text in texts for p in text if p not in known})
            known.update(zip(missing, _lengths(local, missing)))
            n_tokens = [sum(map(known.__getitem__, text)) for text in texts]
            for piece in missing:
                if len(piece) > PIECE_LETTERS:
                    del known[piece]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "n_bytes": batch.column("n_bytes"), "n_tokens": pa.array(n_tokens, pa.int64())}
            )

    rows = docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "text"
    )
    return rows.mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")

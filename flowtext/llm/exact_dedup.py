"""Exact de-duplication that shuffles only rows whose text may occur again.

Pass 1 counts the 64-bit hashes of all texts and keeps those seen twice in a Bloom filter,
whose size follows their number. Pass 2 tests every row against the filter: rows that miss
it are unique and pass straight through, only the others are grouped. A false positive
costs a little shuffling and never changes a result.

Texts are equal when they are identical after lower-casing A-Z; NULL counts as empty.
Of equal texts the row with the largest ``doc_id`` stays. Rows that repeat a
``doc_id`` and its text share one verdict in :func:`copy_ledger`, as do rows without an id
(they are kept if no row with an id has their text), and
:func:`drop_exact_copies` returns one of them. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtext.llm.joins import flag_members, join_groups
from flowtext.workspace import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalized_text(text: Column) -> Column:
    """The text with A-Z in lower case and other letters unchanged; NULL becomes empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def _repeated(hashes: DataFrame) -> DataFrame:
    """The values of column ``h`` that occur more than once, as a written table."""
    return materialize(hashes.groupBy("h").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("h"), "repeated-hashes")


def copy_ledger(docs: DataFrame, blocks: int | None = None) -> DataFrame:
    """For every row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the largest ``doc_id`` with an equal text, ``group_size`` the number of
    rows with that text, ``text_sha256`` the hash of the normalised text. ``blocks`` sets the
    filter's size, which otherwise follows the number of repeated texts.
    """
    prints = materialize(
        docs.select("doc_id", F.sha2(normalized_text(F.col("text")), 256).alias("text_sha256")), "text-prints"
    ).withColumn("h", F.xxhash64("text_sha256"))
    tested = flag_members(prints, _repeated(prints), "maybe_repeated", blocks)
    single = tested.where(~F.col("maybe_repeated")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), "text_sha256"
    )
    several = tested.where("maybe_repeated").select("doc_id", "text_sha256")
    groups = several.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    members = join_groups(several, materialize(groups, "text-groups"), "text_sha256", "group_size")
    members = members.select("doc_id", "keep_id", "group_size", "text_sha256")
    return single.unionByName(members).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_copies(docs: DataFrame, blocks: int | None = None) -> DataFrame:
    """One row of ``docs`` for each distinct normalised text, all columns unchanged."""
    text = normalized_text(F.col("text"))
    repeated = _repeated(docs.select(F.xxhash64(text).alias("h")))
    rows = docs.select(F.struct(*docs.columns).alias("document"), F.xxhash64(text).alias("h"))
    tested = flag_members(rows, repeated, "maybe_repeated", blocks)
    single = tested.where(~F.col("maybe_repeated")).select("document")
    several = tested.where("maybe_repeated").groupBy(
        F.sha2(normalized_text(F.col("document.text")), 256).alias("text_sha256")
    )
    doc_id = F.col("document.doc_id")
    order = F.struct(doc_id.isNotNull(), doc_id)  # never NULL, so a row without an id can stay as well
    keepers = several.agg(F.max_by("document", order).alias("document")).select("document")
    return single.unionByName(keepers).select("document.*")

"""Jobs that apply the corpus operators to a whole ``documents`` table.

Each takes the session and the folder with the tables, and returns one row per document
(or per piece of one) with counts and digests, so that results can be compared cheaply.
Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtext.llm import (
    exact_dedup,
    language_id,
    merkle,
    mixing,
    near_dedup,
    packing,
    passage_quality,
    personal_data,
    repetition,
    substring_dedup,
    suffix_dedup,
    token_alignment,
    token_counts,
)
from flowtext.sources.tables import read_table

#: Documents with more tokens than this need cutting before training.
TOKEN_LIMIT = 512
#: Documents with at least this quality score count as good.
GOOD_SCORE = 0.7


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds the limit."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts.count_tokens(_documents(spark, data_dir), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus with its sources mixed by the square root of their sizes."""
    docs = _documents(spark, data_dir)
    targets = mixing.tempered_targets(mixing.source_sizes(docs))
    return mixing.mix_sources(docs, targets, copy_column="copy")


def document_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition figures of every document, and whether it is kept."""
    return repetition.repetition_report(_documents(spark, data_dir))


def document_copy_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of those with equal texts."""
    return exact_dedup.copy_ledger(_documents(spark, data_dir))


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in the packed training sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(_documents(spark, data_dir), path)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.best_fit_pack(digests)


def _spans_of(*kinds: str) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def _span_list(spans: Column) -> Column:
    """Spans as ``kind:first:last``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["last"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.find_personal_data(_documents(spark, data_dir))
    counts = [F.size(_spans_of(k)).cast("bigint").alias(f"n_{k}") for k in personal_data.BASE_KINDS]
    base = F.sha2(_span_list(_spans_of(*personal_data.BASE_KINDS)), 256)
    return found.select("doc_id", *counts, base.alias("base_sha256"), _span_list(F.col("spans")).alias("spans"))


def document_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without long strings that occur more than once."""
    docs = _documents(spark, data_dir)
    removed = suffix_dedup.remove_repeated_strings(docs)
    cut = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, s: total + s["last"] - s["first"])
    return removed.select(
        "doc_id",
        (cut + F.octet_length("kept_text")).alias("n_bytes"),
        cut.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def document_known_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    removed = substring_dedup.remove_known_passages(_documents(spark, data_dir))
    return removed.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with nearly the same text."""
    return near_dedup.near_copies(_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    docs = _documents(spark, data_dir)
    found = language_id.identify_languages(docs, training=fold != 2, calibration=fold == 3)
    return found.select("doc_id", (fold == 2).alias("held_out"), "lang_pred", "score", "rejected")


def document_manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proof of every document in the data set's Merkle tree, tried on texts that lost their line breaks.

    Documents whose ``crc32(doc_id)`` is even are folded with their line breaks deleted, all others as they are;
    ``verified`` says whether the root comes out.
    """
    tampered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    text = F.when(tampered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    proofs = merkle.dataset_proofs(_documents(spark, data_dir), text)
    folded = proofs.withColumn("folded_root", merkle.fold_proof(F.col("changed"), F.col("proof")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(merkle.proof_digests(F.col("proof")), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer match in every document."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return token_alignment.align_tokens(_documents(spark, data_dir), *paths)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = passage_quality.score_quality(_documents(spark, data_dir), labels)
    predicted = (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted, "n_passages", "top_passage")

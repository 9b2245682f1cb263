"""Prepare a corpus for training: from raw documents to packed token sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the one before it kept;
its result is written to the shared folder and read again, so that a lost executor costs
one stage at most. All but the last return documents with unchanged columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flowtext.llm import exact_dedup, mixing, near_dedup, packing, repetition
from flowtext.sources.tables import read_table
from flowtext.workspace import materialize


def drop_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are long enough and not made of repetition or symbols."""
    return repetition.keep_varied_texts(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sources in proportion to the square root of their sizes; documents may repeat."""
    return mixing.mix_sources(docs, mixing.tempered_targets(mixing.source_sizes(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, with their places in the training sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.best_fit_pack(packing.token_pieces(docs, path))


STAGES = [
    ("quality rules", drop_poor_texts),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

"""Joins that spare rows a shuffle and withstand very frequent keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 64-bit blocks of a Bloom filter at most: 128 MB that every executor holds once.
MAX_BLOCKS = 1 << 24
#: Members for each block. With two bits a member, about 2 % of other values are taken for members.
BLOCK_MEMBERS = 4
#: Blocks in one row of the filter, as a power of two.
PART_BITS = 10
#: Groups with more than this share of all rows are common; there are fewer than its inverse.
COMMON_SHARE = 0.001


def _bits(h: Column) -> Column:
    """Two bits of a block, taken from the hash's high end, which does not choose the block."""
    one = F.lit(1).cast("bigint")
    places = F.shiftrightunsigned(h, 58), F.shiftrightunsigned(h, 52).bitwiseAND(F.lit(63))
    first, second = (F.call_function("shiftleft", one, p.cast("int")) for p in places)
    return first.bitwiseOR(second)


def flag_members(rows: DataFrame, members: DataFrame, flag: str, blocks: int | None = None) -> DataFrame:
    """Add a column ``flag`` to ``rows``: true wherever the hash ``h`` is one of ``members``, and seldom elsewhere.

    ``members`` is a written table with a column ``h``. A Bloom filter of it goes to all tasks, so no row is
    shuffled. The filter grows with the number of members up to ``MAX_BLOCKS``; beyond about 250 million
    members, ever more other rows are flagged too.
    """
    blocks = blocks or min(members.count() // BLOCK_MEMBERS + 1, MAX_BLOCKS)
    block = F.pmod(F.col("h"), F.lit(blocks).cast("bigint"))
    empty = rows.sparkSession.range(blocks).select(F.col("id").alias("block"), F.lit(0).cast("bigint").alias("bits"))
    filled = members.select(block.alias("block"), _bits(F.col("h")).alias("bits")).union(empty)
    filled = filled.groupBy("block").agg(F.bit_or("bits").alias("bits"))
    parts = filled.groupBy(F.shiftright("block", PART_BITS).alias("filter_part")).agg(
        F.sort_array(F.collect_list(F.struct("block", "bits")))["bits"].alias("filter_bits")
    )
    tested = rows.withColumn("filter_part", F.shiftright(block, PART_BITS)).join(F.broadcast(parts), "filter_part", "left")
    place = block.bitwiseAND(F.lit((1 << PART_BITS) - 1)).cast("int")
    hit = F.col("filter_bits")[place].bitwiseAND(_bits(F.col("h"))) == _bits(F.col("h"))
    return tested.withColumn(flag, F.coalesce(hit, F.lit(False))).drop("filter_part", "filter_bits")


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Join every row to its group, however many rows a group has; rows without a group are left out.

    ``groups`` has one row for each ``key``, with the number of its rows in column ``size``. The few common
    groups go to all tasks, so that their rows stay where they are; only the others are joined by key.
    Both inputs are read several times and should be written tables.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    common = F.col(size) > COMMON_SHARE * total
    large = groups.where(common)
    others = rows.join(F.broadcast(large.select(key)), key, "left_anti").join(groups.where(~common), key)
    return rows.join(F.broadcast(large), key).unionByName(others)

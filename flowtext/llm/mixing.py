"""Mix the sources of a corpus to target weights by Poisson replication.

A source that should supply more (or less) than it has is repeated at the rate
``target share * total size / own size``. Every document gets a Poisson number of
copies with that mean, found by inverting the distribution at a uniform number hashed
from the document's id and a seed; so the mixture is repeatable, needs no counter
shared between tasks, and a recomputed task draws the same copies. The copies are then
dealt over all partitions in a random order.

Sizes are UTF-8 bytes plus one for each document, so that empty texts count too. A NULL
source is a source of its own. A source without a target, or with a NULL or negative
one, has the weight 0 and supplies nothing. Rows that repeat a ``doc_id`` get equal
numbers of copies. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtext.workspace import materialize

#: Larger rates are drawn as sums of Poisson numbers with at most this mean, for which 64 steps
#: reach a probability of 1 within the precision of a double.
LARGEST_MEAN = 8.0
STEPS = 64
#: Up to so many sources, their rates are sent to all tasks: half a kilobyte for each.
SHARED_SOURCES = 20_000


def source_sizes(docs: DataFrame) -> DataFrame:
    """``source, size``: UTF-8 bytes and documents of every source, added up."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1
    return docs.groupBy("source").agg(F.sum(size).alias("size"))


def tempered_targets(sizes: DataFrame, power: float = 0.5) -> DataFrame:
    """Target weights ``size ** power``: below 1, small sources gain at the expense of large ones."""
    return sizes.select("source", F.pow(F.col("size").cast("double"), F.lit(power)).alias("weight"))


def repetition_rates(sizes: DataFrame, targets: DataFrame, growth: float = 1.0) -> DataFrame:
    """``source, rate``: mean copies of each document for an output of ``growth`` times the input size."""
    weight = F.greatest(F.coalesce(F.col("t.weight"), F.lit(0.0)), F.lit(0.0))
    joined = sizes.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")), "left")
    weighted = joined.select("s.source", "s.size", weight.alias("weight"))
    totals = weighted.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    share = F.try_divide(F.col("weight"), F.col("all_weight"))
    rate = F.coalesce(share * F.col("all_size") * F.lit(growth) / F.col("size"), F.lit(0.0))
    return weighted.join(F.broadcast(totals)).select("source", rate.alias("rate"))


def _cumulative(mean: Column) -> Column:
    """Poisson probabilities of at most 0, 1, 2, ... copies."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("below"))

    def step(acc: Column, k: Column) -> Column:
        p = acc["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(acc["below"], F.array(F.element_at(acc["below"], -1) + p)).alias("below"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), start, step, lambda acc: acc["below"])


def _uniform(seed: int, *values: Column) -> Column:
    """A number in [0, 1) with 53 random bits, fixed by the seed and the values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 11) * F.lit(2.0**-53)


def mix_sources(
    docs: DataFrame, targets: DataFrame, growth: float = 1.0, seed: int = 17, copy_column: str | None = None
) -> DataFrame:
    """Documents repeated (or left out) so that each source has its target share, in random order.

    ``targets`` has ``source, weight``. The result has the columns of ``docs``; name a
    ``copy_column`` to number the copies of each document from 1; it replaces one of that name.
    """
    rates = materialize(repetition_rates(source_sizes(docs), targets, growth), "repetition-rates")
    draws = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    tables = rates.select(F.col("source").alias("of"), draws.alias("draws"), _cumulative(F.col("rate") / draws).alias("below"))
    if rates.count() <= SHARED_SOURCES:  # texts then need not be sorted by source
        tables = F.broadcast(tables)
    rows = docs.select(F.struct(*docs.columns).alias("document")).join(
        tables, F.col("document.source").eqNullSafe(F.col("of"))
    )
    doc_id = F.col("document.doc_id")

    def add(total: Column, draw: Column) -> Column:
        u = _uniform(seed, doc_id, draw)
        return total + F.size(F.filter("below", lambda p: p <= u))

    copies = F.aggregate(F.sequence(F.lit(1), F.col("draws")), F.lit(0), add)
    dealt = (
        rows.select("document", copies.alias("copies"))
        .where("copies > 0")
        .select("document", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .withColumn("place", F.xxhash64(F.lit(seed + 1), doc_id, F.col("copy")))
        .repartition("place")
        .sortWithinPartitions("place")
    )
    kept = [F.col(f"document.`{c}`") for c in docs.columns if c != copy_column]
    named = [] if copy_column is None else [F.col("copy").alias(copy_column)]
    return dealt.select(*kept, *named)

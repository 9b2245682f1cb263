"""Flow jobs: typing, cleaning, audits and descriptive statistics.

All jobs start from the raw headerless ``flow_records`` and the ``flow_catalog``
dictionary in ``data_dir``. The cleaned flow table is built by
:func:`cleaned_flows`; jobs that compute several statistics from it write it
once (:func:`flowtext.workspace.materialize`) and reuse the written copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtext import workspace
from flowtext.functions.hashing import hash_split_label
from flowtext.operators import cleaning, profiling
from flowtext.operators.sessions import session_summaries
from flowtext.sources import catalog as flow_catalog
from flowtext.sources.tables import read_table

# Traffic measures summarised and correlated with the label, reported in lower case.
SUMMARY_MEASURES = ("sbytes", "dbytes", "Sload", "Dload", "sloss", "dloss")
# Measures whose quantiles are estimated.
QUANTILE_MEASURES = ("dur", "sbytes", "dbytes", "Sload", "Dload")
QUANTILES = (0.5, 0.9, 0.99)
# Categorical flow columns that are indexed; the first three are one-hot features.
CATEGORY_COLUMNS = ("proto", "state", "service", "attack_cat")
ONE_HOT_COLUMNS = ("proto", "state", "service")
FLOW_SPLIT_SEED = 555
FLOW_TRAIN_FRACTION = 0.7


def raw_flows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "flow_records"), read_table(spark, data_dir, "flow_catalog")


def typed_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow records named and typed by the dictionary, one row per record."""
    records, catalog = raw_flows(spark, data_dir)
    return flow_catalog.type_records(records, catalog)


def prepared_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning steps 1-3 (identifiers dropped, labels repaired and filled), repeats kept."""
    return cleaning.prepare_flows(typed_flows(spark, data_dir))


def labelled_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records with labels repaired and filled, identifiers and repeats kept."""
    return cleaning.repair_flow_labels(typed_flows(spark, data_dir))


def cleaned_flows(spark: SparkSession, data_dir: str, also_drop=()) -> DataFrame:
    """The distinct, complete, correctly labelled flow table (lazy)."""
    return cleaning.clean_flows(typed_flows(spark, data_dir), also_drop)


def flow_catalog_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dictionary as ``(position, name, type, recognised)``; fails on bad positions."""
    return flow_catalog.parse_catalog(read_table(spark, data_dir, "flow_catalog"))


def flow_load_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed flow table and return it."""
    return workspace.publish(typed_flows(spark, data_dir), "typed_flows")


def flow_type_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records with unconvertible fields, then count rejects per (column, value).

    The quarantine keeps rejected records whole and untyped with the names of
    their failing columns; the counts are computed from the quarantine, which
    is much smaller than the input.
    """
    records, catalog = raw_flows(spark, data_dir)
    quarantine = workspace.publish(
        flow_catalog.type_rejects(records, catalog), "flow_type_quarantine"
    )
    return flow_catalog.reject_counts(quarantine.drop("failed_columns"), catalog)


def flow_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned flow table and return it."""
    return workspace.publish(cleaned_flows(spark, data_dir), "clean_flows")


def _copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.copy_groups(prepared_flows(spark, data_dir))


def flow_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after each cleaning step: raw, typed_with_nulls, distinct, complete.

    All four figures come from one grouping of the prepared rows by value,
    with the number of copies per group.
    """
    groups = _copy_groups(spark, data_dir)
    totals = groups.agg(
        F.sum("copies").alias("raw"),
        F.sum(F.when(F.col("has_nulls"), F.col("copies")).otherwise(0)).alias("typed_with_nulls"),
        F.count("*").alias("distinct"),
        F.count_if(~F.col("has_nulls")).alias("complete"),
    )
    steps = ["raw", "typed_with_nulls", "distinct", "complete"]
    return totals.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(s).alias("step"), F.coalesce(F.col(f"`{s}`"), F.lit(0)).cast("bigint").alias("rows"))
                    for s in steps
                ]
            )
        )
    )


def flow_collapsed_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of copy counts once identifiers are dropped: ``(copies, groups)``."""
    return _copy_groups(spark, data_dir).groupBy("copies").agg(F.count("*").alias("groups"))


def flow_target_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose Label disagrees with attack_cat, per (attack_cat, Label)."""
    flows = labelled_flows(spark, data_dir)
    normal = F.col("attack_cat") == cleaning.NORMAL_CATEGORY
    conflict = F.col("Label").isNull() | (normal & (F.col("Label") != 0)) | (~normal & (F.col("Label") != 1))
    return flows.filter(conflict).groupBy("attack_cat", "Label").agg(F.count("*").alias("rows"))


def attack_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct, complete flows per attack category."""
    return profiling.group_count(cleaned_flows(spark, data_dir), "attack_cat")


def protocol_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct protocol values of the typed records before cleaning; NULL counts as one."""
    return profiling.distinct_count(typed_flows(spark, data_dir), "proto", alias="protos")


EPISODE_GAP_SECONDS = 30 * 60


def attack_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack flows of each source host, grouped into episodes with no pause of over 30 minutes.

    ``(srcip, started_at, last_at, flows, targets)`` from all records, repeats included;
    ``targets`` counts the hosts that were attacked.
    """
    attacks = typed_flows(spark, data_dir).where(F.col("Label") == 1).select("srcip", "Stime", "dstip")
    episodes = session_summaries(attacks, "srcip", "Stime", "dstip", EPISODE_GAP_SECONDS)
    return episodes.withColumnsRenamed({"events": "flows", "members": "targets"})


def category_index(flows: DataFrame, cols=CATEGORY_COLUMNS) -> DataFrame:
    """``(column_name, value, rows, code)``: codes 0.. by falling frequency, ties by value.

    Values of all columns are counted in one aggregation over a stacked
    projection. Categorical columns have few values, so numbering them per
    column is a small window.
    """
    stacked = flows.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
        )
    )
    counts = stacked.groupBy("column_name", "value").agg(F.count("*").alias("rows"))
    order = Window.partitionBy("column_name").orderBy(F.desc("rows"), F.asc("value"))
    return counts.withColumn("code", (F.row_number().over(order) - 1).cast("bigint"))


def flow_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_index(cleaned_flows(spark, data_dir))


def one_hot_layout(index: DataFrame) -> DataFrame:
    """One-hot slot per value; the last code is the all-zero vector (slot NULL)."""
    sizes = Window.partitionBy("column_name")
    n = F.count("*").over(sizes)
    return index.select(
        "column_name",
        "value",
        "code",
        F.when(F.col("code") < n - 1, F.col("code")).alias("slot"),
        (n - 1).cast("bigint").alias("vector_size"),
    )


def flow_one_hot_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    return one_hot_layout(category_index(cleaned_flows(spark, data_dir), ONE_HOT_COLUMNS))


def flow_measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of six measures, in one aggregation."""
    return profiling.describe_columns(
        cleaned_flows(spark, data_dir), SUMMARY_MEASURES, names=[m.lower() for m in SUMMARY_MEASURES]
    )


def flow_measure_summary_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same summary per attack category."""
    return profiling.describe_columns(
        cleaned_flows(spark, data_dir),
        SUMMARY_MEASURES,
        by="attack_cat",
        names=[m.lower() for m in SUMMARY_MEASURES],
    )


def flow_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each measure with Label."""
    return profiling.label_correlation(
        cleaned_flows(spark, data_dir), SUMMARY_MEASURES, "Label", names=[m.lower() for m in SUMMARY_MEASURES]
    )


def label_service_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.crosstab(cleaned_flows(spark, data_dir), "Label", "service")


def label_state_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.crosstab(cleaned_flows(spark, data_dir), "Label", "state")


def flow_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.histogram(cleaned_flows(spark, data_dir), "dur", bins=100)


def top_services(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.top_values(cleaned_flows(spark, data_dir), "service", k=20)


def top_protocols(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.top_values(cleaned_flows(spark, data_dir), "proto", k=20)


def attack_rate_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows, attacks and attack share per service."""
    return (
        cleaned_flows(spark, data_dir)
        .groupBy("service")
        .agg(F.count("*").alias("flows"), F.count_if(F.col("Label") == 1).alias("attacks"))
        .withColumn("attack_share", F.col("attacks") / F.col("flows"))
    )


def approx_flow_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of five measures, rank error below 1/10,000.

    ``percentile_approx`` keeps a bounded quantile summary per task and merges
    them, so memory does not grow with the data; every result is a value
    present in the data.
    """
    flows = cleaned_flows(spark, data_dir)
    aggs = [
        F.percentile_approx(F.col(m).cast("double"), list(QUANTILES), 10000).alias(f"q{i}")
        for i, m in enumerate(QUANTILE_MEASURES)
    ]
    wide = flows.agg(*aggs)
    entries = [
        F.struct(F.lit(m.lower()).alias("measure"), F.lit(q).alias("quantile"), F.col(f"q{i}")[j].alias("value"))
        for i, m in enumerate(QUANTILE_MEASURES)
        for j, q in enumerate(QUANTILES)
    ]
    return wide.select(F.inline(F.array(*entries)))


def approx_distinct_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct source hosts per attack category (HyperLogLog++, 1% rsd).

    Runs before identifiers are dropped. The sketch is a fixed-size register
    array per group, merged map-side, so a host that sends a large share of
    all records costs nothing extra.
    """
    flows = labelled_flows(spark, data_dir)
    return flows.groupBy("attack_cat").agg(
        F.approx_count_distinct("srcip", rsd=0.01).cast("bigint").alias("sources")
    )


def split_flows(flows: DataFrame, fraction: float = FLOW_TRAIN_FRACTION, seed: int = FLOW_SPLIT_SEED) -> DataFrame:
    """Add ``split`` ('train' or 'test') from a hash of the row's own values and the seed."""
    return flows.withColumn("split", hash_split_label(fraction, seed, *flows.columns))


def flow_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 70/30 train and test parts of the cleaned flows; report rows per part."""
    parts = split_flows(cleaned_flows(spark, data_dir))
    return workspace.publish(parts, "flow_split", partition_by=["split"]).groupBy("split").agg(F.count("*").alias("rows"))


def flow_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full descriptive profile as ``(section, key, metric, value)``.

    Row and protocol counts describe the typed records before cleaning; every
    other section describes the cleaned table, which is written once and read
    by each section.
    """
    typed = typed_flows(spark, data_dir)
    clean = workspace.materialize(cleaning.clean_flows(typed), "profile_clean_flows")

    def section(df: DataFrame, name: str, key, metrics) -> DataFrame:
        key_col = F.lit(None).cast("string") if key is None else F.col(key).cast("string")
        entries = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
        return df.select(F.lit(name).alias("section"), key_col.alias("key"), F.inline(F.array(*entries)))

    parts = [
        section(profiling.row_count(typed).withColumnRenamed("rows", "typed_rows"), "counts", None, ["typed_rows"]),
        section(profiling.distinct_count(typed, "proto", "protos"), "counts", None, ["protos"]),
        section(profiling.row_count(clean).withColumnRenamed("rows", "clean_rows"), "counts", None, ["clean_rows"]),
        section(profiling.group_count(clean, "attack_cat"), "attack_category", "attack_cat", ["rows"]),
        section(
            profiling.describe_columns(clean, SUMMARY_MEASURES, names=[m.lower() for m in SUMMARY_MEASURES]),
            "summary",
            "measure",
            ["count", "mean", "stddev", "min", "max"],
        ),
        section(
            profiling.label_correlation(clean, SUMMARY_MEASURES, "Label", names=[m.lower() for m in SUMMARY_MEASURES]),
            "label_correlation",
            "measure",
            ["correlation"],
        ),
        section(profiling.top_values(clean, "service"), "top_services", "service", ["rows", "rank"]),
        section(profiling.top_values(clean, "proto"), "top_protocols", "proto", ["rows", "rank"]),
        section(profiling.histogram(clean, "dur"), "duration_histogram", "bin", ["lower", "upper", "rows"]),
    ]
    for other in ("service", "state"):
        tab = profiling.crosstab(clean, "Label", other).select(
            F.concat_ws("|", F.col("Label").cast("string"), F.col(other)).alias("pair"), "rows"
        )
        parts.append(section(tab, f"label_{other}_crosstab", "pair", ["rows"]))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result

"""Flow jobs against their reference SQL, and the laws the cleaning must obey."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowtext.operators import cleaning
from flowtext.plans import flow_sql, flows
from flowtext.sources.catalog import type_records
from tests.conftest import assert_same

SQL_CHECKED_JOBS = [
    ("attack_category_counts", flow_sql.ATTACK_CATEGORY_COUNTS_SQL),
    ("flow_cleaning_audit", flow_sql.FLOW_CLEANING_AUDIT_SQL),
    ("flow_collapsed_duplicates", flow_sql.FLOW_COLLAPSED_DUPLICATES_SQL),
    ("flow_target_conflicts", flow_sql.FLOW_TARGET_CONFLICTS_SQL),
    ("protocol_distinct_count", flow_sql.PROTOCOL_DISTINCT_COUNT_SQL),
    ("flow_category_index", flow_sql.FLOW_CATEGORY_INDEX_SQL),
    ("flow_one_hot_layout", flow_sql.FLOW_ONE_HOT_LAYOUT_SQL),
    ("flow_measure_summary", flow_sql.FLOW_MEASURE_SUMMARY_SQL),
    ("flow_measure_summary_by_category", flow_sql.FLOW_MEASURE_SUMMARY_BY_CATEGORY_SQL),
    ("flow_label_correlation", flow_sql.FLOW_LABEL_CORRELATION_SQL),
    ("label_service_crosstab", flow_sql.LABEL_SERVICE_CROSSTAB_SQL),
    ("label_state_crosstab", flow_sql.LABEL_STATE_CROSSTAB_SQL),
    ("flow_duration_histogram", flow_sql.FLOW_DURATION_HISTOGRAM_SQL),
    ("top_services", flow_sql.TOP_SERVICES_SQL),
    ("top_protocols", flow_sql.TOP_PROTOCOLS_SQL),
    ("attack_rate_by_service", flow_sql.ATTACK_RATE_BY_SERVICE_SQL),
    ("flow_clean", flow_sql.CLEAN_FLOWS_SQL),
    ("flow_catalog_parse", flow_sql.FLOW_CATALOG_PARSE_SQL),
    ("flow_load_typed", flow_sql.FLOW_LOAD_TYPED_SQL),
    ("flow_type_rejects", flow_sql.FLOW_TYPE_REJECTS_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CHECKED_JOBS, ids=[n for n, _ in SQL_CHECKED_JOBS])
def test_flow_job_matches_sql(spark, sf_small, name, sql):
    assert_same(getattr(flows, name)(spark, sf_small), sf_small, sql)


ODD_JOBS = SQL_CHECKED_JOBS[:6] + SQL_CHECKED_JOBS[-1:]


@pytest.mark.parametrize("name,sql", ODD_JOBS, ids=[n for n, _ in ODD_JOBS])
def test_flow_job_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same(getattr(flows, name)(spark, odd_dir), odd_dir, sql)


def test_cleaning_is_idempotent_and_complete(spark, sf_small):
    clean = flows.cleaned_flows(spark, sf_small)
    again = cleaning.drop_null_rows(cleaning.drop_duplicate_rows(cleaning.repair_flow_labels(clean)))
    assert clean.count() == again.count() == clean.distinct().count()
    assert clean.filter(cleaning.incomplete(clean)).count() == 0


def test_step_order_keeps_normal_traffic(spark, sf_small):
    typed = flows.typed_flows(spark, sf_small)
    wrong_order = cleaning.drop_null_rows(cleaning.drop_columns(typed, cleaning.FLOW_IDENTIFIERS))
    assert wrong_order.filter(F.col("attack_cat").isNull()).count() == 0
    assert flows.cleaned_flows(spark, sf_small).filter(F.col("attack_cat") == "Normal").count() > 0


def test_split_is_exhaustive_and_repeatable(spark, sf_small):
    clean = flows.cleaned_flows(spark, sf_small)
    a = flows.split_flows(clean).collect()
    b = flows.split_flows(clean.repartition(5).orderBy(F.rand(7))).collect()
    assert len(a) == clean.count()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
    share = sum(1 for r in a if r["split"] == "train") / len(a)
    assert abs(share - 0.7) < 0.05


def test_quantiles_are_present_values_within_rank_error(spark, sf_small):
    q = {(r["measure"], r["quantile"]): r["value"] for r in flows.approx_flow_measure_quantiles(spark, sf_small).collect()}
    clean = flows.cleaned_flows(spark, sf_small)
    values = sorted(float(r[0]) for r in clean.select("sbytes").collect())
    n = len(values)
    for quantile in flows.QUANTILES:
        v = q[("sbytes", quantile)]
        assert v in values
        lo = values.index(v) + 1
        hi = n - values[::-1].index(v)
        assert min(abs(r - quantile * n) for r in range(lo, hi + 1)) <= 0.01 * n


def test_distinct_sources_close_to_exact(spark, sf_small):
    approx = {r[0]: r[1] for r in flows.approx_distinct_sources(spark, sf_small).collect()}
    exact = {
        r[0]: r[1]
        for r in flows.labelled_flows(spark, sf_small).groupBy("attack_cat").agg(F.count_distinct("srcip")).collect()
    }
    for cat, n in exact.items():
        assert abs(approx[cat] - n) <= max(0.05 * n, 1 if n <= 20 else 0)


def test_dedup_with_id_keeps_smallest_id(spark):
    df = spark.createDataFrame([(3, "a", 1.0), (1, "a", 1.0), (2, "b", None), (5, "b", None)], "id int, k string, v double")
    kept = sorted(tuple(r) for r in cleaning.drop_duplicate_rows(df, id_col="id").collect())
    assert kept == [(1, "a", 1.0), (2, "b", None)]
    assert cleaning.filter_predicate(df, "k = 'a'").count() == 2


def test_profile_sections_agree(spark, sf_small):
    rows = flows.flow_profile(spark, sf_small).collect()
    by = {}
    for r in rows:
        by.setdefault(r["section"], []).append(r)
    clean_rows = [r["value"] for r in by["counts"] if r["metric"] == "clean_rows"][0]
    assert sum(r["value"] for r in by["attack_category"]) == clean_rows
    assert sum(r["value"] for r in by["duration_histogram"] if r["metric"] == "rows") == clean_rows
    assert sum(r["value"] for r in by["label_service_crosstab"]) == clean_rows
    assert {r["key"] for r in by["summary"]} == {"sbytes", "dbytes", "sload", "dload", "sloss", "dloss"}


def test_cleaning_computes_each_value_once(spark):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(value):
        calls.add(1)
        return value

    typed = spark.range(20).select(F.lit("Worms").alias("attack_cat"), counted("id").alias("sbytes"))
    assert len(cleaning.clean_flows(typed).collect()) == 20
    assert calls.value == 20


def test_wide_records_are_typed_by_compiled_code(spark):
    # The JVM never compiles a method of more than 8,000 bytes.
    width = 40
    records = spark.range(3).select(*[F.concat(F.lit(" "), F.col("id").cast("string")).alias(f"_c{i}") for i in range(width)])
    fields = [(i + 1, f"n{i}", "integer" if i % 2 else "float", None) for i in range(width)]
    typed = type_records(records, spark.createDataFrame(fields, "no long, name string, type string, description string"))
    assert [tuple(r) for r in typed.orderBy("n0").collect()] == [(i,) * width for i in range(3)]
    report = typed._jdf.queryExecution().debug().codegenToSeq()
    sizes = [report.apply(i)._3().maxMethodCodeSize() for i in range(report.size())]
    assert sizes and max(sizes) <= 8000

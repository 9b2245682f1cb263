"""Evaluation jobs over the ``model_scores`` table of scored rows.

Each job groups by (model, split) and uses :mod:`flowtext.operators.metrics`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtext.operators import metrics
from flowtext.sources.tables import read_table

GROUP = ["model", "split"]


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def binary_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores(spark, data_dir).filter(F.col("task") == "binary")


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.accuracy(scores(spark, data_dir), GROUP)


def model_precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.binary_confusion(binary_scores(spark, data_dir), GROUP)


def model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area by probability and by raw score."""
    rows = binary_scores(spark, data_dir).filter(F.col("label").isin(0, 1))
    by_prob = metrics.area_under_roc(rows, GROUP, "label", "probability").withColumnRenamed("auc", "auc_probability")
    by_raw = metrics.area_under_roc(rows, GROUP, "label", "raw_score").withColumnRenamed("auc", "auc_raw")
    present = rows.select(*GROUP).distinct()
    return present.join(by_prob, GROUP, "left").join(by_raw, GROUP, "left")


def model_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area by probability from at most 1,000 thresholds."""
    rows = binary_scores(spark, data_dir).filter(F.col("label").isin(0, 1))
    auc = metrics.area_under_roc_binned(rows, GROUP, "label", "probability", bins=1000)
    present = rows.select(*GROUP).distinct()
    return present.join(auc, GROUP, "left")


def model_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_curve(binary_scores(spark, data_dir), GROUP, "label", "probability")


def model_weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.weighted_f1(scores(spark, data_dir), GROUP)


def model_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_matrix(scores(spark, data_dir), GROUP)


def model_class_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.class_f1(scores(spark, data_dir), GROUP)


MODEL_ACCURACY_SQL = """
SELECT model, split, count(*) AS rows, count(*) FILTER (WHERE prediction = label) AS correct,
       count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy
FROM model_scores GROUP BY model, split
"""

MODEL_PRECISION_RECALL_F1_SQL = """
WITH c AS (
  SELECT model, split,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn
  FROM model_scores WHERE task = 'binary' GROUP BY model, split)
SELECT model, split, tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1
FROM c
"""

_PAIRWISE_AUC = """
  SELECT model, split,
         CASE WHEN count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0 THEN
           (SELECT sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0 END)
            FROM r p, r n WHERE p.model = g.model AND p.split = g.split AND n.model = g.model
              AND n.split = g.split AND p.label = 1 AND n.label = 0)
           / (count(*) FILTER (WHERE label = 1) * count(*) FILTER (WHERE label = 0)) END AS auc
  FROM r g GROUP BY model, split
"""

MODEL_AUC_SQL = f"""
WITH b AS (SELECT * FROM model_scores WHERE task = 'binary' AND label IN (0, 1)),
     g AS (SELECT DISTINCT model, split FROM b),
     pa AS (WITH r AS (SELECT model, split, label, probability AS s FROM b
                       WHERE probability IS NOT NULL AND NOT isnan(probability)) {_PAIRWISE_AUC}),
     ra AS (WITH r AS (SELECT model, split, label, raw_score AS s FROM b
                       WHERE raw_score IS NOT NULL AND NOT isnan(raw_score)) {_PAIRWISE_AUC})
SELECT g.model, g.split, pa.auc AS auc_probability, ra.auc AS auc_raw
FROM g LEFT JOIN pa USING (model, split) LEFT JOIN ra USING (model, split)
"""

MODEL_ROC_CURVE_SQL = """
WITH r AS (SELECT model, split, label, probability AS s FROM model_scores
           WHERE task = 'binary' AND label IN (0, 1) AND probability IS NOT NULL AND NOT isnan(probability)),
     t AS (SELECT model, split, count(*) FILTER (WHERE label = 1) AS P,
                  count(*) FILTER (WHERE label = 0) AS N FROM r GROUP BY ALL),
     d AS (SELECT DISTINCT model, split, s FROM r)
SELECT d.model, d.split, d.s AS threshold,
       CASE WHEN t.N > 0 THEN (SELECT count(*) FROM r WHERE r.model = d.model AND r.split = d.split
                                 AND r.label = 0 AND r.s >= d.s) / t.N END AS fpr,
       CASE WHEN t.P > 0 THEN (SELECT count(*) FROM r WHERE r.model = d.model AND r.split = d.split
                                 AND r.label = 1 AND r.s >= d.s) / t.P END AS tpr
FROM d JOIN t USING (model, split)
"""

MODEL_CONFUSION_MATRIX_SQL = """
SELECT model, split, label, prediction, count(*) AS rows FROM model_scores GROUP BY ALL
"""

MODEL_CLASS_F1_SQL = """
WITH c AS (SELECT model, split, label AS class, 1 AS sup, 0 AS pred, CASE WHEN label = prediction THEN 1 ELSE 0 END AS tp
           FROM model_scores
           UNION ALL SELECT model, split, prediction, 0, 1, 0 FROM model_scores),
     s AS (SELECT model, split, class, sum(sup) AS support, sum(pred) AS predicted, sum(tp) AS tp FROM c GROUP BY ALL)
SELECT model, split, class, support, predicted, tp,
       CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS precision,
       CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall,
       CASE WHEN support + predicted > 0 THEN 2 * tp / (support + predicted) ELSE 0 END AS f1
FROM s
"""

MODEL_WEIGHTED_F1_SQL = f"""
SELECT model, split, sum(support * f1) / sum(support) AS weighted_f1 FROM ({MODEL_CLASS_F1_SQL}) GROUP BY ALL
"""

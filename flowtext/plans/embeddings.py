"""Clustering quality checked on the shared labelled ``embeddings`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowtext.operators.metrics import silhouette
from flowtext.sources.tables import read_table


def embedding_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette with cluster = label, squared Euclidean distance."""
    return silhouette(read_table(spark, data_dir, "embeddings"), "label", "embedding")


EMBEDDING_SILHOUETTE_SQL = """
WITH p AS (SELECT vec_id, label AS c, CAST(embedding AS DOUBLE[]) AS v FROM embeddings
           WHERE label IS NOT NULL AND embedding IS NOT NULL
             AND len(embedding) = (SELECT max(len(embedding)) FROM embeddings)
             AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND NOT isnan(x)))),
     d AS (SELECT a.vec_id, a.c AS ca, b.c AS cb,
                  list_sum(list_transform(list_zip(a.v, b.v), lambda z: (z[1] - z[2]) * (z[1] - z[2]))) AS dist
           FROM p a JOIN p b ON a.vec_id <> b.vec_id),
     m AS (SELECT vec_id, ca, cb, avg(dist) AS md FROM d GROUP BY ALL),
     sz AS (SELECT c, count(*) AS n FROM p GROUP BY c),
     s AS (SELECT p.vec_id,
                  CASE WHEN sz.n = 1 THEN 0.0 ELSE (
                    WITH ab AS (SELECT max(md) FILTER (WHERE cb = p.c) AS a, min(md) FILTER (WHERE cb <> p.c) AS b
                                FROM m WHERE m.vec_id = p.vec_id)
                    SELECT CASE WHEN a = 0 AND b = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END FROM ab) END AS s
           FROM p JOIN sz ON sz.c = p.c)
SELECT count(*) AS points,
       CASE WHEN (SELECT count(*) FROM sz) >= 2 THEN avg(s) END AS silhouette FROM s
"""

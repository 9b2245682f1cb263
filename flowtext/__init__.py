"""flowtext: network-flow and short-text analytics as Spark jobs.

The package is organised by layer:

- ``sources``: reading tables and typing raw flow records by their data dictionary.
- ``functions``: column expressions (number parsing, tokenisers, hash splits).
- ``operators``: DataFrame-to-DataFrame building blocks (cleaning, profiling,
  ranking, features, metrics, sketches, phrase statistics, models).
- ``plans``: complete jobs over named input tables, one function per job.
- ``streaming``: Structured Streaming sources and running aggregations.

Every job takes a ``SparkSession`` and the folder that holds its input tables,
and returns a lazy ``DataFrame``; nothing is collected except bounded metadata
(catalogs, vocabularies, cluster statistics, model coefficients).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "workspace"]

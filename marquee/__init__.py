"""marquee: pre-release outcome analytics for dated tabular records on Spark.

The package turns a raw film catalogue (JSON-valued cells, dirty dates, zero
meaning unknown) into cleaned tables, point-in-time history features, time
based splits, MLlib models, evaluation tables with confidence intervals,
attributions and drift reports. Every operator is a ``DataFrame -> DataFrame``
function; only fitted state (vocabularies, bounds, model parameters) ever
reaches the Spark driver.

Sub-packages:

* ``sources``   -- typed readers and writers of the raw and derived tables.
* ``functions`` -- column expressions (JSON lists, dates, flags, bins, tails).
* ``operators`` -- table operators: cleaning, bridges, splits, encoders,
  history windows, lookups, profiles, tests, metrics, drift, models,
  attributions and run-log queries.
* ``plans``     -- end-to-end jobs over a folder of tables.
* ``streaming`` -- Structured Streaming ingestion, scoring and drift.
"""

__version__ = "0.1.0"

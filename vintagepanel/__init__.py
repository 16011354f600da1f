"""vintagepanel: a Spark-native warehouse for versioned panel data.

A *versioned panel* holds one measure per entity and period (here: an
unemployment rate per area and calendar year) that is re-issued again and
again by dated releases. The package lands release extracts as dated
Parquet snapshots, validates and reloads them idempotently into a history
table, picks the newest version of every observation, derives an
analytical mart (change, trend, yearly mean, deviation, rank, percentile,
band), upserts it into a stored mart and publishes dashboard views.

Everything is expressed with DataFrame / Spark SQL / Structured Streaming
operations so that Catalyst plans it and the work spreads over a cluster.

Subpackages:

* ``functions`` - Column -> Column helpers (bands, trends, exact rounding).
* ``operators`` - DataFrame -> DataFrame building blocks (versions, windows,
  checks, profiles, revisions, approximate statistics).
* ``sources``   - readers and writers (CSV extracts, dated snapshots,
  history and mart tables, catalog tables, JDBC).
* ``plans``     - composite jobs (mart build, upsert, views, reconciliation,
  end-to-end release runs).
* ``streaming`` - Structured Streaming jobs (release gate, release profile,
  incremental release loading).
* ``queries``   - ready-made ``(spark, data_dir) -> DataFrame`` entry points
  over a folder holding ``rate_history``, ``raw_extract`` and ``rate_mart``.
"""

__version__ = "0.1.0"

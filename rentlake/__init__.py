"""rentlake: a PySpark medallion pipeline for rental-listing feeds.

Raw advert lines (all text, as typed by agents and scrapers) are landed in a
Bronze table with lineage and row-level quality warnings, cleaned and typed
into a Silver table, and summarised into Gold market tables by suburb,
property type and state.  Declared data tests and a freshness grade check the
published tables.  Everything is expressed with Spark's own DataFrame
functions so that Catalyst can prune, push down and fuse the work.

Packages:

* ``rentlake.functions`` -- ``Column -> Column`` building blocks (text
  clean-up, guarded parsing, exact statistics).
* ``rentlake.sources`` -- readers for the delivered feed and its manifest,
  delivered CSV files, and path-based layer tables (create, truncate and
  insert, append, partition replace).
* ``rentlake.operators`` -- ``DataFrame -> DataFrame`` steps: Bronze, Silver,
  Gold, quality checks, profiling, advert histories, market reports.
* ``rentlake.plans`` -- runnable jobs, each a function of
  ``(spark, tables_dir)`` returning a DataFrame.
* ``rentlake.streaming`` -- Structured Streaming versions of ingestion and of
  the running counts over arriving files.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

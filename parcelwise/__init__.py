"""parcelwise: property-listing analytics on Apache Spark.

The library turns downloaded search exports and stored lookup responses into
a dated history of enriched listings, and summarizes per day how far asking
prices sit above tax assessments.  Every job is a DataFrame plan: reads are
pruned Parquet or CSV scans, lookups are joins over stored responses, and the
summaries are pre-aggregated before they shuffle.

Layout:

* ``sources``   -- reading tables, parsing CSV export bodies, history and
  summary storage.
* ``functions`` -- Column expressions (keys, null handling, JSON fields).
* ``operators`` -- reusable DataFrame operators (summaries, exact medians,
  latest-per-key, search filters, lookup resolution, graph grouping).
* ``plans``     -- end-to-end jobs and reports, each a function of
  ``(spark, root)`` where ``root`` is the folder holding the tables.
* ``streaming`` -- Structured Streaming versions of the daily jobs.
"""

__version__ = "0.1.0"

"""playstar: a Spark-native loader that turns raw listening logs and a song
catalogue into an analytics-ready star schema, plus the reports, audits and
streaming jobs built on top of it.

Layout:

* ``functions``  - column expressions (blank-to-NULL, epoch conversion,
  calendar parts, match keys, surrogate keys, text normalisation).
* ``operators``  - reusable DataFrame operators (deduplication, newest row
  per key, gapless numbering, lookups, incremental loads, constraint
  checks, graph and sketch operators).
* ``sources``    - JSON ingest, file inventory and the versioned Parquet
  warehouse the loads write to.
* ``plans``      - the music-specific jobs: staging, star builds, full and
  incremental loads, reports, audits, similarity and models.
* ``streaming``  - Structured Streaming versions of the incremental loads.
"""

__version__ = "0.1.0"

"""tidewater: warehouse and streaming analytics as Spark DataFrame jobs.

Subpackages:

- ``sources``: table, file, text, CSV, JSON, ORC and JDBC readers and writers.
- ``functions``: column-level helpers (tokenizing, parsing, UTC time buckets).
- ``operators``: reusable DataFrame operators (cogroup, as-of lookup, ordinal
  ranking, statistics, sketches, wide-column cells, keyed upserts, compaction).
- ``plans``: the end-to-end analyses, each a function of ``(spark, tables_dir)``.
- ``streaming``: Structured Streaming jobs (spend report, archives, dimension table).
"""

__version__ = "0.1.0"

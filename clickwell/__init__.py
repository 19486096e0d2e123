"""clickwell: clickstream and real-time warehouse jobs on Apache Spark.

The package turns raw topic tables (access-log lines, ragged JSON events,
database change messages, product snapshots) into typed tables, enriches
them from dimensions, attributes conversions to clicks, deduplicates and
aggregates them under skew and over event-time windows, and delivers the
results through replay-safe sinks.

Layout:

* ``functions`` - column expressions (query-string decoding, strict number
  parsing, JSON value access, epoch time formatting).
* ``sources``   - topic tables in batch and streaming form, start positions,
  bounded scans, dimension tables.
* ``operators`` - DataFrame -> DataFrame transformations, usable on batch and
  (where Spark allows) streaming DataFrames.
* ``streaming`` - stream runners and sinks (upsert tables, ledgered
  exactly-once delivery, fan-out, JSON topics, archives).
* ``plans``     - complete jobs: read tables from a folder, run operators,
  return the result DataFrame.
"""

__version__ = "0.1.0"

"""hourwise: an hourly device-telemetry mart built on Spark.

Raw prosthesis events are rolled up per hour, user and device, enriched with
the latest CRM record of each device, stored in a month/hour partitioned
Parquet mart that can be rebuilt one window at a time or refreshed from a
stream, and served as per-user reports (rows, CSV or JSON documents).

Subpackages:

* ``functions`` - column expressions (time buckets, measures, text rules).
* ``sources``   - schemas, readers, warehouse tables and document writers.
* ``operators`` - DataFrame-to-DataFrame building blocks (dedup, rollup, ...).
* ``plans``     - the jobs and reports, each a function of a session and inputs.
* ``streaming`` - Structured Streaming jobs that keep stored results current.
"""

__version__ = "0.1.0"

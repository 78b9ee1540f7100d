"""starload: load, conform and report on a clinic star-schema warehouse with Spark.

The package turns raw daily file drops and operational tables into a dimensional
warehouse (calendar, Type 1 and Type 2 dimensions, synchronised facts), publishes
denormalised reports, and summarises load history. Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so Catalyst
plans, prunes and distributes the work.

Sub-packages:

* ``functions`` - column expressions (parsing, text rules, date and time rules).
* ``operators`` - generic table operators (keys, merges, checks, lookups, calendar).
* ``sources``   - readers and writers (Parquet tables, CSV drops, JDBC, documents).
* ``plans``     - the clinic warehouse built from the operators, plus runnable jobs.
* ``streaming`` - incremental ingest and alert streams with Structured Streaming.
"""

__version__ = "0.1.0"

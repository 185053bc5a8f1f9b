"""stratum: metadata-driven layered data loading on Apache Spark.

A control table names the source tables to load and how (full or past a
high-water mark, merge keys, lineage values).  Each table moves through four
layers -- landing, bronze, silver and gold -- as Spark jobs, with an append-only
audit log of row counts per table, layer and run.  Around the loader sit the
checks and reports a data team runs on the control table, the audit log and
the landed history.

Subpackages:

* ``functions`` -- column expressions shared by all jobs (names, stamps, marks).
* ``sources``   -- readers: table folders, JDBC, landing zone, layer tables.
* ``sinks``     -- writers: landing batches, snapshots, versioned tables, JDBC.
* ``operators`` -- DataFrame-to-DataFrame building blocks (watermark filter,
  lineage, upsert, history replay, data-quality checks, comparisons).
* ``plans``     -- control, audit, gold and layer jobs, and the named reports.
* ``streaming`` -- Structured Streaming variants of ingest, dedup and upsert.
"""

__version__ = "0.1.0"

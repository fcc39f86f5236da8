"""stratum: layered, incremental housing-data pipelines on Apache Spark.

Data moves from raw extracts through landing, bronze, silver and gold tables
stored as plain Parquet folders.  Upserts, row-level change capture and
incrementally maintained aggregates are ordinary DataFrame operators, so
Catalyst plans every step and the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"

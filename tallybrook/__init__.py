"""Bank-transaction ledgers and merchant resolution on Apache Spark.

Entry points live in `jobs` (write to the store), `reports` (read-only) and `streaming`.
They are built from `plans`, `operators` and `functions`, which take and return DataFrames
and Columns, and from `sources`, which reads and publishes tables.
"""

__version__ = "0.2.0"

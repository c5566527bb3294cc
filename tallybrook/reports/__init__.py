"""Read-only entry points. Each takes `(spark, source)`, where `source` is a store or a directory of tables."""

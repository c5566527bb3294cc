"""Entry points that write to the store.

Every job takes `(spark, source, output)`. It reads the tables under `source`, publishes its
changes under `output` in one atomic commit and returns the outcome for each row. Without
`output` it publishes to a new folder in the cluster's checkpoint directory, as a trial run.
"""

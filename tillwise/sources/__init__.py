"""Table I/O: schemas, the Parquet store, exports and the cluster's shared scratch directory."""

"""Writers of the lake: partitioned Parquet, replay-safe overwrites, text exports."""

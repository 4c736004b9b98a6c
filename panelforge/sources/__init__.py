"""Reading and landing extracts, the storage root, table sinks and the idempotent Parquet merge."""

"""The Parquet tables and snapshots that jobs publish to."""

"""Time-weighted rewards and activity statistics for on-chain keepers, on Apache Spark."""

__version__ = "0.1.0"

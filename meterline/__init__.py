"""meterline: a Spark-native refinery for taxi-trip JSON feeds.

Landed JSON-lines files become a bronze table (with dead letters for lines
that do not parse), a validated and deduplicated silver table (with a
quarantine for rows that fail named quality rules), and gold revenue tables,
in batch or as a checkpointed stream. Versioned Parquet tables add as-of
snapshots, conditional updates, history, compaction and retention.
"""

__version__ = "0.1.0"

"""Month-partitioned Parquet tables with switch-on-success writes, loads and load cursors."""

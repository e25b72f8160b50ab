"""Structured Streaming versions of the daily store aggregates.

Both read a folder of Parquet files as a file stream and survive a stop: progress is
kept in a checkpoint folder, and every micro-batch writes its output through the
warehouse's switch-on-success tables keyed by the batch id, so a batch replayed after
a stop replaces its own earlier output instead of adding to it.
"""

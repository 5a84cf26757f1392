"""Structured Streaming versions of the sales ETL, the pair totals and the
landed CSV ingest.  Every query keeps its progress (and aggregation state)
in a checkpoint folder, so it can be stopped and restarted at any point
without losing or repeating input."""

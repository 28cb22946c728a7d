"""Structured Streaming versions of the activity and site jobs.

Each job takes a streaming DataFrame, output folders and a checkpoint folder, and
returns the started ``StreamingQuery``. Sinks write each micro-batch into its own
``batch=<id>`` folder with overwrite, so a batch replayed after a failure replaces its
own earlier output and every batch takes effect exactly once.
"""

from docframe.streaming.jobs import (
    activities_per_day_stream,
    batch_table,
    crew_stats_stream,
    eva_payload_stream_import,
    eva_records_dedup_stream,
    site_payload_stream_ingest,
    sites_per_center_stream,
    table_stream,
)

__all__ = [
    "activities_per_day_stream",
    "batch_table",
    "crew_stats_stream",
    "eva_payload_stream_import",
    "eva_records_dedup_stream",
    "site_payload_stream_ingest",
    "sites_per_center_stream",
    "table_stream",
]

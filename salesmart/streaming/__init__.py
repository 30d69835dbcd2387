"""Structured Streaming jobs over order lines and delivery addresses.

Every query keeps its progress and state in a checkpoint folder, so a stopped
query restarts where it left off.  A micro-batch that runs again after a
failure is written once.
"""

from salesmart.streaming.jobs import (
    category_amounts,
    dedup_lines,
    ingest_files,
    quarantine_addresses,
    read_file_stream,
    running_item_revenue,
    running_salesperson_commission,
    store_order_owners,
    watermarked_daily_revenue,
)

__all__ = [
    "category_amounts",
    "dedup_lines",
    "ingest_files",
    "quarantine_addresses",
    "read_file_stream",
    "running_item_revenue",
    "running_salesperson_commission",
    "store_order_owners",
    "watermarked_daily_revenue",
]

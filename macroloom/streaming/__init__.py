"""Structured Streaming jobs that keep store tables up to date.

Revisions and log lines can arrive arbitrarily late, so no job uses a watermark and late data is
never dropped. Every sink is an idempotent upsert. Combined with checkpointing, this prevents data
loss and duplicates on restart, and makes results independent of batch boundaries and arrival order.
"""

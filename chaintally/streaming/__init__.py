"""Background Structured Streaming jobs.

Ledger rows can arrive arbitrarily late and must not be dropped, so no job sets a watermark. State
is persisted in tables, where it can be queried and does not consume executor memory.
"""

"""Incremental merges of new batches (deliveries) into stored marts, with the same result as a full rebuild.

Each batch has a name. Merges are idempotent: replaying a name or the same rows is a no-op, and an interrupted merge is
completed by the next one. These jobs store ledgers alongside their mart, so use a location that no full run writes to.
"""

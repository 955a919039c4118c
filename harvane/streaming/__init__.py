"""Streaming jobs that incrementally update tables as files arrive.

Runs and reports can arrive weeks late and must still be processed, so no watermark could safely
evict entries from a state store. State is kept in day-partitioned tables instead, and each
micro-batch rewrites only the affected partitions. Each table commits its last applied batch number
atomically with the data, so replaying a batch after a restart is idempotent.
"""

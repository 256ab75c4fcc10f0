"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Terminals can be offline for weeks, so late data is always accepted and no job has a watermark. A late row can also
retract a result, which an append-only sink cannot express. Each micro-batch is therefore merged into the store as one
version. All state lives in those tables, so processing redelivered rows is idempotent, even under a new checkpoint.
"""

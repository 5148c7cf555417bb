"""Structured Streaming jobs that refine incoming data and maintain live quote and arrival tables.

Files can arrive days late and no rows may be dropped, so these jobs do not use watermarks. Keyed
state is stored in RocksDB, so a micro-batch accesses only its own keys, and live tables write only
the rows that it changes. Replaying a micro-batch is idempotent.
"""

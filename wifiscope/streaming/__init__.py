"""Structured Streaming jobs.

Every job reads its bronze table as a file stream, records progress in a
checkpoint and runs batch code in ``foreachBatch``.  Outputs are either
named by batch id and overwritten (so a replayed batch replaces its own
output) or merged idempotently, so stops, restarts and replays neither
lose nor repeat data.
"""

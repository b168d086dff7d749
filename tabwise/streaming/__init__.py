"""Structured Streaming jobs for arriving answers and uploads.

Every job runs with a checkpoint folder, so a stopped job restarts where it
left off; outputs are either the file sink (exactly-once through its commit
log) or per-batch folders that a replayed batch overwrites.
"""

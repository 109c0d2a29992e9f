"""Stored tables updated incrementally from batches of edits, deliveries and downloads.

All merges are idempotent: replaying a batch has no effect.
"""

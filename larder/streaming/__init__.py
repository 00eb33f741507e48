"""Streaming jobs that incrementally update stored tables from the live point-of-sale feed."""

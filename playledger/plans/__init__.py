"""Batch jobs that update the stored tables. All of them are safe to rerun."""

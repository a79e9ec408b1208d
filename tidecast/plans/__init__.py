"""Batch jobs that combine operators with writes, locking and run event logging."""

"""Batch jobs that write to a store. Each is idempotent and safe to retry after a failure."""

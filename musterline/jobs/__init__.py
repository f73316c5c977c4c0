"""Batch jobs that run operators against a store, with atomic and idempotent writes."""

"""Idempotent scheduled batch jobs that maintain stored tables."""

"""Idempotent batch jobs that read named inputs, apply operators and write tables."""

"""Idempotent output sinks. Replaying a batch never exposes duplicates to readers."""

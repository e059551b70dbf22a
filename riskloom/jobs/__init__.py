"""Idempotent batch jobs that maintain stored tables. Each can be rerun or restarted without creating duplicates."""

"""Idempotent batch jobs that read from and write to a store or a directory."""

"""Sinks for file systems and relational databases. All writes are idempotent."""

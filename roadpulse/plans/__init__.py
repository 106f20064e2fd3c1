"""Batch jobs as DataFrame functions, each beside a SQL statement of its result."""

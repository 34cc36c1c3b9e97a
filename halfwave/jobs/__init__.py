"""Batch jobs that write tables and can be safely rerun after an interruption."""

"""Batch jobs that chain operators, write tables and are safe to rerun after an interruption."""

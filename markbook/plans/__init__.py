"""Batch jobs that read and write a warehouse folder. Each job is safe to rerun."""

"""Batch jobs that keep the build history and its reports up to date. Each is safe to interrupt and rerun."""

"""Batch jobs that read logs, exports or tables and write to `Outputs`."""

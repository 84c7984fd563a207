"""Sinks for tables and CSV exports."""

"""Readers for the log archive, the message topic, CSV exports and dataset directories."""

"""Sinks that write results to tables and upload files."""

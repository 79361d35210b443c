"""Batch jobs: each takes its input and an output folder, and leaves stored tables and upload files."""

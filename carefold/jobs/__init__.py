"""Batch jobs that load or update tables. Each writes a new folder without modifying its input."""

"""Readers and writers: input tables, raw log files, CSV files and published output."""

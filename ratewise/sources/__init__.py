"""Readers and writers: table folders, raw CSV exports, splits, reports, run logs."""

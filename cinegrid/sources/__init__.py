"""Scans and sinks: landed responses, raw lines, stage files and the history."""

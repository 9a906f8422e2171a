"""Structured Streaming versions of the ingest and reports.

Streams read files as they land in a folder, keep their progress in a
checkpoint folder, and can be stopped and restarted at any point without
losing or repeating rows.
"""

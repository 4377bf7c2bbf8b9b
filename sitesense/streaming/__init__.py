"""Incremental processing: continuous extraction and scoring of arriving
states, and per-file replacement of rows in stored tables."""

"""Readers for stored tables and raw files, and the writer for predictions."""

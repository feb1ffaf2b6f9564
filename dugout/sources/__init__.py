"""Data I/O: input tables, raw JSON payloads, stored results and scratch storage."""

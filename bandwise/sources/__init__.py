"""Typed table scans, upload-line parsing and table writers."""

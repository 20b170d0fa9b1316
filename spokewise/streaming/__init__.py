"""Structured Streaming jobs that incrementally update tables from new order lines and workbooks."""

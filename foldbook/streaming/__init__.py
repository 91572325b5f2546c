"""Streaming monitors that incrementally update stored tables from predictions and logs."""

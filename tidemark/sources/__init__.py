"""Readers for queue records, archived log files and captured feed messages."""

"""Readers of raw lines, zip archives, delimited and quoted text and CSV; the table catalog."""

"""Validate delivered spreadsheet exports and ingest them into a table of raw sales lines."""

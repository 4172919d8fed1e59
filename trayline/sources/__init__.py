"""Readers and writers for input tables, spreadsheet exports, stored tables, CSV and JDBC."""

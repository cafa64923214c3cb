"""Readers and writers for files, tables, reports and message topics."""

"""Readers and writers: the raw tables with declared schemas, CSV import and export."""

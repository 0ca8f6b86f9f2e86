"""Readers and writers: input tables, statement pages, statement CSVs and stored results."""

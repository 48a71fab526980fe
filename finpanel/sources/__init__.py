"""Readers and writers: raw tables, landed payloads, CSV, JDBC and published tables."""

"""Readers and writers: ERP tables, relational-database scans, CSV history files."""

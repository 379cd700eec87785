"""Readers and writers: raw tables, stored tables, CSV and the catalog."""

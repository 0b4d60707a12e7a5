"""Readers and writers: archives, delimited files, tables and the catalog."""

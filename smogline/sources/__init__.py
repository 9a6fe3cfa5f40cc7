"""Readers and writers: catalogs, landing folders and the stored star schema."""

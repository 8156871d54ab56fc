"""Readers and writers: input tables, delimited files, stored web pages and versioned outputs."""
